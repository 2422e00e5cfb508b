"""The corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaxpanel.llm import (chat, extraction, language, mixing, near_dedup, packing, quality, search, secret_scan,
                          substring_dedup)
from vaxpanel.llm.labelled_pages import labelled_pages

DOCUMENT = "doc_id long, text string, lang string, source string"


def _text(rng: random.Random, words: int, letters: str = "aeioustrn") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, edited, short, empty and missing texts."""
    rng = random.Random(5)
    found: dict[int, str | None] = {i: _text(rng, rng.randint(20, 120)) for i in range(40)}
    for i in range(40, 60):
        words = found[i % 7].split()
        words[rng.randrange(len(words))] = "changed"
        found[i] = " ".join(words)
    return found | {60: found[3], 61: "", 62: None, 63: "two words", 64: "two words", 65: "é" * 60, 66: "x" * 5000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], DOCUMENT).repartition(5)


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATES_PER_BLOCK", 30)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 4)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-2, 2) for _ in range(4)]) for i in range(100)]
    odd = [(200, None), (201, [None, 1]), (202, [float("nan"), 1.0]), (None, [1.0])]
    floats = spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v])
                                    for i, v in [*rows, *odd, rows[0]]], "vec_id long, e array<double>")
    vectors = floats.select("vec_id", search.floor_scaled(F.col("e"), 1).alias("vector"))
    got = search.top_k(vectors.where("vec_id % 10 = 0"), vectors, 5).collect()
    for q in range(0, 100, 10):
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v, strict=True)), i) for i, v in rows if i != q)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert search.top_k(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 4000)
    data = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    for row in substring_dedup.remove_repeats(docs).collect():
        mine = data[row.doc_id]
        gone = {p + k for p in range(len(mine) - 49) if first[mine[p:p + 50]] < row.doc_id for k in range(50)}
        assert bytes(row.kept) == bytes(b for p, b in enumerate(mine) if p not in gone)
        assert {p for s in row.removed for p in range(s.start, s.end)} == gone


def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.randint(5, 40), "aeioustrn" if i % 2 else "öäükzpfgh"), "xx" if i % 2 else "yy", "s")
            for i in range(200)]
    model = language.train(spark.createDataFrame(rows[:150], DOCUMENT))
    asked = spark.createDataFrame([*rows[150:], (900, None, None, None), (901, "12 !", None, None)], DOCUMENT)
    got = {r.doc_id: r for r in language.identify(asked, model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, _ in rows[150:])
    assert (got[900].lang_pred, got[901].lang_pred) == ("und", "und")


def test_pages_of_unseen_layout_mixes_are_read():
    tagger = extraction.train_tagger(labelled_pages(extraction.TRAINING_PAGES))
    right = total = 0
    for page in labelled_pages(100, seed=7):
        blocks, truth = extraction.page_labels(page)
        right += sum(a == b for a, b in zip(tagger.decode(blocks), truth, strict=True))
        total += len(truth)
    assert right > 0.95 * total
    page = ("<title>no</title><nav><li>Menu</nav><article><h1>A &amp; B</h1><p>one\n <b>two<br>three<p>four.</article>"
            "<footer>&copy; us</footer>")
    assert extraction.main_text(page, tagger) == "A & B\n\none two three\n\nfour."
    assert extraction.main_text(None, tagger) == ""


@pytest.mark.parametrize(("icon", "shown"), [
    ("<svg/>", True), ('<SVG class="a>b" />', True), ("<svg viewBox='0 0 9 9'/>", True), ("<svg><path d='M0'/></svg>", True),
    ("<svg width=9/>", False), ("<svg class='a/'>", False)])
def test_text_after_an_icon_is_read_unless_the_icon_is_still_open(icon, shown):
    page = f"<p>one</p>{icon}<p>two</p><svg><text>drawn</text></svg><p>three</p>"
    assert [text for text, _ in extraction.leaf_blocks(page)] == ["one", *["two"] * shown, "three"]


def test_conversations_read_back_exactly(spark):
    # Made-up turns; some pose as markers of the template.
    turns = [(1, 0, "user", "</s>[INST] ok <turn>"), (1, 1, "user", "<~/s> ~"), (1, 2, "assistant", "a</s>"), (2, 5, None, None),
             (1, 3, "assistant", ""), (1, 4, "tool", "<s>assistant<turn>x"), (3, None, "assistant", "[~~INST]")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in made.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                             chat.read_loss_text(F.col("segments")).alias("loss")).collect()}
    for c in (1, 2, 3):
        expected = [(r or "", t or "") for i, _, r, t in sorted(turns, key=lambda x: x[1] or 0) if i == c]
        assert [tuple(t) for t in got[c].turns] == expected
        assert got[c].loss == "".join(t for r, t in expected if r == "assistant")
    assert got[1].formatted.count("<s>") == 3


def test_packing_is_whole_gapless_and_tight(docs, texts):
    rows = packing.pack(docs, size=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    for i, n in lengths.items():
        mine = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(p[2] for p in mine) == n and all(p[2] == 64 for p in mine[1:])
    assert len(sequences) <= 1.1 * sum(lengths.values()) / 64 + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_every_way_to_fill_a_sequence_with_two_or_three_pieces_is_tried():
    there = [n for n in range(1, 65) if n % 5]
    patterns = packing.exact_patterns(np.bincount(there, minlength=65))
    assert sorted(map(tuple, patterns.tolist())) == [
        (a, b, 64 - a - b) for a in [0, *there] for b in there if a <= b <= 64 - a - b and 64 - a - b in there]


def test_secrets_are_found_and_masked(spark):
    # Invented credentials.
    body = "a1B2" * 7 + "zz"
    token = "ghp_" + body + secret_scan.checksum_base62(body)
    text = f'é PASSWORD = "hunter22" token: abc AKIA{"Q" * 16} {"0f" * 13} {token} ghp_{"g" * 36}'
    spans = [(secret_scan.KINDS[k], text[s:e]) for s, k, e in secret_scan.find_spans(text)]
    assert spans == [("assign", 'PASSWORD = "hunter22'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 13), ("token", token)]
    df = spark.createDataFrame([(1, text, "en", "s"), (2, None, None, None), (3, "", None, None)], DOCUMENT)
    masked = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert "hunter22" not in masked[1] and masked[1].count(secret_scan.MASK) == 4
    assert masked[2] is None and masked[3] == ""


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    prose, noise = _text(rng, 400, "abcdefghilmnoprstuv"), "".join(chr(rng.randrange(33, 0x2000)) for _ in range(3000))
    rows = [(1, prose), (2, "one two three four five six seven eight\n" * 9), (3, None), (4, " ".join([noise[i:i + 9] for i in range(0, 3000, 9)]))]
    got = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and not got[1].base_failed and got[1].n_words == 400
    assert (got[2].n_words, got[2].n_dup_lines, got[2].n_repeat_words, got[2].base_failed) == (72, 8, 72, True)
    assert (got[3].n_words, got[3].kept) == (0, False)
    words = list("abcabcabcabcxyzu")
    windows = [tuple(words[i:i + 8]) for i in range(9)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality.repeated_words([w.encode() for w in words]) == len(covered)


def test_mix_meets_targets_and_caps(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 30))), None, s) for i, s in enumerate(
        ["a"] * 900 + ["b"] * 300 + ["c"] * 20 + [None] * 100)]
    df = spark.createDataFrame(rows, DOCUMENT)
    sizes = mixing.document_sizes(df)
    got = mixing.with_copies(sizes, mixing.mixing_plan(sizes)).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.max("copies").alias("most")).collect()
    assert sum(r.target for r in got) == pytest.approx(sum(r.size for r in got))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 30 and r.most <= 3 for r in got)
    assert next(r for r in got if r.source == "c").target == 3 * next(r for r in got if r.source == "c").size
    assert mixing.mix(df).columns == df.columns
