"""Extract the main text of web pages.

A page is read as a sequence of leaf blocks: runs of text without a block-level
tag inside.  A linear-chain conditional random field labels each block as article
or not, from the tags, classes, ids and roles of its ancestors and a few measures
of its text.  It is trained on labelled pages by gradient ascent on their
likelihood and decoded by Viterbi, so a block's neighbours count as well.

Defined results: a null or empty page, or one without article text, gives an empty
text; unclosed and stray tags are tolerated; comments, scripts, styles and the
head never give text, and an unclosed comment or script hides the rest of the page; rows with the same id are read one by one.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vaxpanel.llm.labelled_pages import Part, labelled_pages

TRAINING_PAGES = 300
EPOCHS = 15
LEARNING_RATE = 0.1
PENALTY = 1e-4

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
_NO_NESTING = frozenset("p li td th tr dt dd option".split())
#: Elements whose content is never part of the page's text.
_HIDDEN = frozenset("script style noscript template title head textarea select svg iframe object".split())
#: Of these, what only their own closing tag ends; without one they hide the rest of the page.
_RAW = frozenset("script style title textarea iframe".split())
#: Deeper elements count as siblings, as in browsers.
MOST_NESTED = 512
_MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)|[!?/])")
_TAG_END = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _HIDDEN}
_BARE_VALUE = re.compile(r"""=\s*[^\s"'][^\s"']*$""")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

Block = tuple[str, list[str]]


@lru_cache(1 << 14)
def _own_features(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element tells about the blocks inside it."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    words = _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return (f"in {tag}", *(f"named {w}" for w in words))


def _text_features(text: str, linked: int) -> list[str]:
    n = text.count(" ") + 1
    return [f"words {min(6, int(math.log2(n)))}", f"linked {round(2 * linked / len(text))}",
            "sentence" if text[-1] in ".!?" else "no stop", "sign" if "©" in text else "no sign"]


def markup(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The visible parts of a page in order: (text, False, "", "") or ("", is closing, tag, attributes).

    The page is read once from start to end, whatever is left open in it.
    """
    at, quoted, never_closed = 0, True, set()
    while start := _MARKUP.search(page, at):
        if start.start() > at:
            yield page[at:start.start()], False, "", ""
        if start["comment"]:
            end = page.find("-->", start.start() + 2)
            at = end + 3 if end >= 0 else len(page)
            continue
        end = _TAG_END.match(page, start.end()) if quoted and start["tag"] else None
        if end:
            at = end.end()
        else:  # a quote that nothing closes: from here on tags end at the first >
            quoted = quoted and not start["tag"]
            at = page.find(">", start.end()) + 1
            if not at:
                return
        if not start["tag"]:
            continue
        tag, attributes, is_closing = start["tag"].lower(), page[start.end():at - 1], bool(start["close"])
        # Only svg can close itself.  A slash at the end of a value without quotes belongs to the value.
        is_empty = tag == "svg" and attributes.endswith("/") and not _BARE_VALUE.search(attributes)
        if tag in _HIDDEN and not is_closing and tag not in never_closed and not is_empty:
            if end := _CLOSING[tag].search(page, at):
                at = end.end()
                continue
            if tag in _RAW:
                return
            never_closed.add(tag)
        if not is_empty:
            yield "", is_closing, tag, attributes
    yield page[at:], False, "", ""


def leaf_blocks(page: str) -> list[Block]:
    """(text, features) of every leaf block in page order; white space runs become one space."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            inside = {f for tag, own in open_tags if tag not in _INLINE for f in own}
            nearest = next((tag for tag, _ in reversed(open_tags) if tag not in _INLINE), "page")
            blocks.append((text, sorted(inside) + [f"leaf {nearest}"] + _text_features(text, min(linked, len(text)))))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == tag:
                del open_tags[i:]
                return

    for text, is_closing, tag, attributes in markup(page):
        if not tag:
            pieces.append(text)
            if any(tag == "a" for tag, _ in open_tags[-3:]):
                linked += len(text)
            continue
        if tag not in _INLINE:
            finish()
        elif tag in ("br", "img", "wbr"):
            pieces.append(" " if tag != "wbr" else "")
        if is_closing:
            close(tag)
        elif tag not in _VOID:
            if tag in _NO_NESTING:
                close(tag)
            if len(open_tags) < MOST_NESTED:
                open_tags.append((tag, _own_features(tag, attributes)))
    finish()
    return blocks


class BlockTagger:
    """Linear-chain conditional random field with the labels 0 (other) and 1 (article)."""

    def __init__(self) -> None:
        self.weights: defaultdict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, features: list[str]) -> float:
        """How much the block speaks for the article."""
        return sum(self.weights.get(f, 0.0) for f in features)

    def learn(self, blocks: list[list[str]], truth: list[int], rate: float) -> None:
        """One step up the gradient of the log-likelihood of a labelled page."""
        emit = [math.exp(max(-30.0, min(30.0, self.scores(f)))) for f in blocks]
        jump = [[math.exp(w) for w in row] for row in self.moves]
        forward, backward = [], [(0.5, 0.5)]
        a, b = 1.0, emit[0]
        for i, e in enumerate(emit):
            if i:
                a, b = a * jump[0][0] + b * jump[1][0], (a * jump[0][1] + b * jump[1][1]) * e
            a, b = a / (a + b), b / (a + b)
            forward.append((a, b))
        for e in reversed(emit[1:]):
            a, b = backward[-1][0], backward[-1][1] * e
            a, b = jump[0][0] * a + jump[0][1] * b, jump[1][0] * a + jump[1][1] * b
            backward.append((a / (a + b), b / (a + b)))
        backward.reverse()
        for i, features in enumerate(blocks):
            (a, b), (c, d) = forward[i], backward[i]
            error = truth[i] - b * d / (a * c + b * d)
            for f in features:
                self.weights[f] += rate * (error - PENALTY * self.weights[f])
            if i:
                pair = [[forward[i - 1][x] * jump[x][y] * (emit[i] if y else 1.0) * backward[i][y] for y in (0, 1)]
                        for x in (0, 1)]
                total = sum(map(sum, pair))
                for x in (0, 1):
                    for y in (0, 1):
                        seen = truth[i - 1] == x and truth[i] == y
                        self.moves[x][y] += rate * (seen - pair[x][y] / total)

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of a page."""
        if not blocks:
            return []
        back, best = [], (0.0, self.scores(blocks[0]))
        for features in blocks[1:]:
            score, step = self.scores(features), []
            reached = []
            for y in (0, 1):
                from_0, from_1 = best[0] + self.moves[0][y], best[1] + self.moves[1][y]
                step.append(int(from_1 > from_0))
                reached.append(max(from_0, from_1) + (score if y else 0.0))
            best = (reached[0], reached[1])
            back.append(step)
        labels = [int(best[1] > best[0])]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def page_labels(page: list[Part]) -> tuple[list[list[str]], list[int]]:
    """Features and true labels of the blocks of a labelled page."""
    blocks = leaf_blocks("".join(part[0] for part in page))
    truth = [int(main) for _, text, main in page if text is not None]
    return [features for _, features in blocks], truth


def train_tagger(pages: list[list[Part]]) -> BlockTagger:
    """Fit the field to labelled pages."""
    tagger = BlockTagger()
    examples = [page_labels(page) for page in pages]
    for epoch in range(EPOCHS):
        for blocks, truth in examples:
            tagger.learn(blocks, truth, LEARNING_RATE / (1 + epoch))
    return tagger


def main_text(page: str | None, tagger: BlockTagger) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = leaf_blocks(page or "")
    labels = tagger.decode([features for _, features in blocks])
    return "\n\n".join(text for (text, _), label in zip(blocks, labels, strict=True) if label)


def extract(pages: DataFrame, tagger: BlockTagger | None = None, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the html; other columns stay as they are."""
    tagger = tagger or train_tagger(labelled_pages(TRAINING_PAGES))
    others = [c for c in pages.columns if c not in (html_column, "text")]
    schema = T.StructType([*[pages.schema[c] for c in others], T.StructField("text", T.StringType())])

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tagger) for page in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*others, html_column).mapInArrow(extracted, schema)
