"""Align the tokens of two tokenizers and weigh the links between their vocabularies.

Both tokenizers cut the same bytes: a space followed by the text.  Wherever a token
of each ends at the same byte, the text falls into groups, and all tokens of one
group are linked.  A pair of ids counts once for each document that links it; these
counts over the whole corpus tell which pairs belong together.

A range of bytes is aligned on its own as a :class:`Fragment`: an open prefix, closed
groups and an open suffix.  Fragments are joined by an associative operation, with the
empty fragment as its neutral element, so the ranges of a very long document are aligned
by many tasks and joined as a tree.  Ranges may end anywhere, also inside a token's
surroundings; each is read with the words at its borders, where both tokenizers always
part: before a single space between two characters that are not white space.

Defined results: a null or empty text, or one that a tokenizer does not give back byte
by byte, has no tokens; rows that share an id are aligned one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.llm.packing import byte_bpe
from vaxpanel.session import cut_lineage, new_run_dir

#: Longer texts are aligned in ranges of this many characters.
RANGE_CHARS = 1 << 16
#: A range may end where a border between words is this near on both sides; otherwise it goes on.
BORDER_CHARS = 1 << 10
#: How many neighbouring fragments one task joins.
FRAGMENTS_JOINED = 8
#: Links are spread out in portions of about this many.
LINKS_AT_ONCE = 1 << 22
#: Linked pairs of ids, counted for each document, that are scored together.
PAIRS_PER_BLOCK = 1 << 22
#: A pair of ids is one number, ``a * PAIR_BASE + b``; both vocabularies are smaller than this.
PAIR_BASE = 1 << 16

_BORDER = re.compile(r"(?<=\S) (?=\S)")


def _no_tokens() -> np.ndarray:
    return np.zeros(0, np.int64)


@dataclass
class Fragment:
    """The tokens that end inside a range of bytes, and where both tokenizers end one together.

    ``a_cuts[i]`` and ``b_cuts[i]`` are the numbers of tokens up to the i-th common end.
    What precedes the first is the open prefix, what follows the last the open suffix.
    """
    a: np.ndarray = field(default_factory=_no_tokens)
    b: np.ndarray = field(default_factory=_no_tokens)
    a_cuts: np.ndarray = field(default_factory=_no_tokens)
    b_cuts: np.ndarray = field(default_factory=_no_tokens)
    readable: bool = True

    def __add__(self, after: Fragment) -> Fragment:
        """The fragment of both ranges: this one's suffix and the other's prefix become one group."""
        return Fragment(np.concatenate([self.a, after.a]), np.concatenate([self.b, after.b]),
                        np.concatenate([self.a_cuts, after.a_cuts + len(self.a)]),
                        np.concatenate([self.b_cuts, after.b_cuts + len(self.b)]), self.readable and after.readable)


class TokenizerPair:
    """Two tokenizers and the bytes of each of their tokens."""

    def __init__(self, a: tiktoken.Encoding, b: sentencepiece.SentencePieceProcessor):
        self.a, self.b = a, b
        self.a_bytes = [a.decode_single_token_bytes(i) for i in range(a.n_vocab)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(b.get_piece_size()) for piece in [b.id_to_piece(i)]]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        #: Ids as text, each followed by the sign that it has inside and at the end of a group.
        self.written = [f"{i}{sign}" for table, signs in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                        for i in range(len(table)) for sign in signs]

    def fragment(self, text: str, low: int = 0, high: int | None = None) -> Fragment:
        """Align the bytes from ``low`` to ``high`` of ``text``, which starts with a space."""
        data = text.encode()
        a, b = self.a.encode_to_numpy(text).astype(np.int64), np.array(self.b.encode(text[1:], num_threads=1), np.int64)
        for ids, table in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join([table[i] for i in ids.tolist()]) != data:
                return Fragment(readable=False)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        high = len(data) if high is None else high
        (a_from, a_to), (b_from, b_to) = (np.searchsorted(ends, [low, high], side="right") for ends in (a_ends, b_ends))
        a_ends, b_ends = a_ends[a_from:a_to], b_ends[b_from:b_to]
        at = np.searchsorted(b_ends, a_ends)
        common = np.flatnonzero(np.append(b_ends, -1)[at] == a_ends)
        return Fragment(a[a_from:a_to], b[b_from:b_to], common + 1, at[common] + 1)

    def whole_text(self, text: str | None) -> Fragment:
        return self.fragment(" " + text) if text else Fragment()

    def groups(self, whole: Fragment) -> str:
        """The groups of a document as text: ``a1,a2|b1;a3|b2,b3``."""
        a_group = np.searchsorted(whole.a_cuts, np.arange(len(whole.a)), side="right")
        b_group = np.searchsorted(whole.b_cuts, np.arange(len(whole.b)), side="right")
        last_a, last_b = np.zeros(len(whole.a), bool), np.zeros(len(whole.b), bool)
        last_a[whole.a_cuts - 1] = last_b[whole.b_cuts - 1] = True
        order = np.empty(len(whole.a) + len(whole.b), np.int64)
        order[np.arange(len(whole.a)) + np.append(0, whole.b_cuts)[a_group]] = 2 * whole.a + last_a
        order[np.arange(len(whole.b)) + whole.a_cuts[b_group]] = 2 * (len(self.a_bytes) + whole.b) + last_b
        return "".join([self.written[i] for i in order.tolist()])[:-1]

    def links(self, whole: Fragment) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of ids a document links, sorted, and how often."""
        group = np.searchsorted(whole.a_cuts, np.arange(len(whole.a)), side="right")
        first = np.append(0, whole.b_cuts)[group]
        partners = whole.b_cuts[group] - first if len(group) else _no_tokens()
        total = np.append(0, np.cumsum(partners))
        portions = []
        for portion in range(0, int(total[-1]), LINKS_AT_ONCE):
            s, e = np.searchsorted(total[1:], [portion, portion + LINKS_AT_ONCE], side="right")
            e = e if portion + LINKS_AT_ONCE < total[-1] else len(partners)
            each = partners[s:e]
            b = np.arange(total[e] - total[s]) + np.repeat(first[s:e] - (total[s:e] - total[s]), each)
            portions.append(np.unique(np.repeat(whole.a[s:e] * PAIR_BASE, each) + whole.b[b], return_counts=True))
        if len(portions) == 1:
            return portions[0]
        pairs, at = np.unique(np.concatenate([_no_tokens(), *(p for p, _ in portions)]), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate([_no_tokens(), *(n for _, n in portions)]), len(pairs)).astype(np.int64)


@cache
def tokenizer_pair(folder: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe(os.path.join(folder, "byte_bpe_50k.tiktoken")),
                         sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")))


def text_ranges(text: str, size: int = RANGE_CHARS) -> list[tuple[str, int, int]]:
    """Cut a space and ``text`` into ranges: (words around the range, first byte and end of the range in them)."""
    text = " " + text
    starts, limits, ends = [0], [0], []
    for at in range(size, len(text), size):
        before = _BORDER.search(text, max(1, at - BORDER_CHARS), at + 2)
        after = _BORDER.search(text, at, at + BORDER_CHARS)
        if before and after and before.start() <= at:
            starts.append(before.start())
            limits.append(at)
            ends.append(after.start())
    return [(text[s:e], len(text[s:low].encode()), len(text[s:high].encode()))
            for s, e, low, high in zip(starts, [*ends, len(text)], limits, [*limits[1:], len(text)], strict=True)]


_FRAGMENT = ("a", "b", "a_cuts", "b_cuts")


def _stored(fragment: Fragment) -> list[bytes | bool]:
    return [*(getattr(fragment, c).astype("<u4").tobytes() for c in _FRAGMENT), fragment.readable]


def _fragments(rows: pa.Table | pa.RecordBatch) -> Iterator[Fragment]:
    for *arrays, readable in zip(*(rows[c].to_pylist() for c in (*_FRAGMENT, "readable")), strict=True):
        yield Fragment(*(np.frombuffer(a, "<u4").astype(np.int64) for a in arrays), readable)


def _long_documents(docs: DataFrame, folder: str) -> DataFrame:
    """One fragment for each document of ``docs`` (id, text), aligned in ranges by many tasks."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                ranges = text_ranges(text.as_py())
                words, low, high = zip(*ranges, strict=True)
                n = len(ranges)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array([i] * n)) for c in (0, 1)), pa.array(range(n), pa.int32()),
                     pa.array(words), pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=cut_schema.names)

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(folder)
        for batch in batches:
            for i, (words, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in (3, 4, 5)), strict=True)):
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], *(
                    pa.array([value]) for value in _stored(pair.fragment(words, low, high)))], names=schema.names)

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        whole = reduce(Fragment.__add__, _fragments(rows), Fragment())
        columns = [rows[0][:1], rows[1][:1], pa.array([rows["part"][0].as_py() // FRAGMENTS_JOINED], pa.int32()),
                   *(pa.array([value]) for value in _stored(whole))]
        return pa.table(columns, names=schema.names)

    keys = [T.StructField("row", T.LongType()), docs.schema["id"], T.StructField("part", T.IntegerType())]
    cut_schema = T.StructType([*keys, *T.StructType.fromDDL("words string, low long, high long")])
    schema = T.StructType([*keys, *T.StructType.fromDDL(
        "a binary, b binary, a_cuts binary, b_cuts binary, readable boolean")])
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    ranges = cut_lineage(numbered.mapInArrow(cut, cut_schema))
    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    fragments = ranges.repartition("row", "part").mapInArrow(aligned, schema)
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FRAGMENTS_JOINED)).applyInArrow(joined, schema)
        parts = math.ceil(parts / FRAGMENTS_JOINED)
    return fragments.drop("row", "part")


def align(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and what it links.

    ``groups`` is written as in :meth:`TokenizerPair.groups`.  ``pairs`` and ``times`` hold
    :meth:`TokenizerPair.links` as 32-bit unsigned integers, and ``block`` gathers a bounded number
    of them.  ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` on every
    machine; without it the environment variable TOKENIZER_DIR names the folder.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([docs.schema[id_column], *T.StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary, block long")])
    types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary(), pa.int64()]

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(folder)
        block, pairs_in_block = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = (text.as_py() for text in batch["text"]) if "text" in batch.schema.names else None
            rows, first = [], 0
            for i, whole in enumerate(_fragments(batch) if texts is None else map(pair.whole_text, texts)):
                whole = whole if whole.readable else Fragment()
                pairs, times = pair.links(whole)
                if pairs_in_block > PAIRS_PER_BLOCK:
                    block, pairs_in_block = block + 1, 0
                pairs_in_block += len(pairs)
                rows.append((len(whole.a), len(whole.b), len(whole.a_cuts), int(times.sum()), pair.groups(whole),
                             pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes(), block))
                if i + 1 == len(batch) or len(rows) == 500 or len(pairs) > PAIRS_PER_BLOCK // 64:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch["id"][first:i + 1], *columns], names=schema.names)
                    rows, first = [], i + 1

    is_long = F.coalesce(F.char_length("text") > RANGE_CHARS, F.lit(False))
    long_documents = _long_documents(texts.where(is_long), folder)
    return texts.where(~is_long).mapInArrow(described, schema).unionByName(long_documents.mapInArrow(described, schema))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (see :func:`align`) with ``count_sum`` and ``n_best`` in place of what each document links.

    ``count_sum`` adds up, over the links of a document, how many documents link the same pair
    of ids.  ``n_best`` is the number of links that no other pair with the same first id exceeds.

    The pairs of many documents are merged into blocks first, so a pair that every document links is
    sent once for each block.
    """
    spark = aligned.sparkSession
    stored_at = new_run_dir(spark, "alignment")
    aligned.write.parquet(stored_at)
    stored = spark.read.schema(aligned.schema).parquet(stored_at)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(block: int, texts: list[bytes]) -> pa.RecordBatch:
            pairs, documents = np.unique(np.frombuffer(b"".join(texts), "<u4"), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)),
                                               pa.array(documents)], names=["block", "pair", "documents"])

        current, texts = None, []
        for batch in batches:
            for block, pairs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current and texts:
                    yield merged(current, texts)
                    texts = []
                current = block
                texts.append(pairs)
        if texts:
            yield merged(current, texts)

    in_blocks = stored.select("block", "pairs").mapInArrow(counted, "block long, pair long, documents long")
    counts = in_blocks.withColumn("documents", F.sum("documents").over(Window.partitionBy("pair"))).withColumn(
        "a", F.floor(F.col("pair") / PAIR_BASE))
    # One row for each id of a vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    known = counts.join(highest, "a").select("block", "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))

    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def scored(documents: pa.Table, known: pa.Table) -> pa.Table:
        known = known.group_by(["pair", "documents", "best"]).aggregate([]).sort_by("pair")
        pairs, times = (np.frombuffer(b"".join(documents[c].to_pylist()), "<u4").astype(np.int64) for c in ("pairs", "times"))
        at = np.searchsorted(known["pair"].to_numpy(), pairs)
        ends = np.cumsum([len(p) // 4 for p in documents["pairs"].to_pylist()], dtype=np.int64)

        def sums(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(times * values[at]))[ends], prepend=0))

        return pa.table([*(documents[f.name] for f in kept), sums(known["best"].to_numpy().astype(np.int64)),
                         sums(known["documents"].to_numpy())], names=schema.names)

    return stored.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(scored, schema)
