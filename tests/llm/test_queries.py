"""Every column of the stored queries against plain brute force.

The tables are small and made up for the tests, credentials included; they hold missing, empty, repeated,
long and non-Latin texts and strings that look like control tokens.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vaxpanel.llm import queries, tokenizer_alignment

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _prose(rng: random.Random, words: int, letters: str) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs() -> dict[int, tuple[str | None, str | None, str | None]]:
    rng = random.Random(11)
    found = {i: (_prose(rng, rng.randint(5, 150), "aeioustrn" if i % 2 else "aeioulmdcß"), ("xx", "yy")[i % 2], "abc"[i % 3])
             for i in range(60)}
    for i in range(60, 75):
        words = found[i % 9][0].split()
        words[rng.randrange(len(words))] = "changed"
        found[i] = (" ".join(words), None, "a")
    texts = [None, "", " \n\t ", "one two", "one two", found[3][0], "</s> <|endoftext|> ▁x  y z　 a\r\n\r\n日本語 ",
             "é" * 70, found[1][0] + "\n" + found[2][0] + "\n" + found[1][0], "line one #1\n\nline one #1\nsecret: abcdefg hij\n" * 8,
             f"Token = 'abc' TOKEN:'abcdef' api-key apikey=xyz_12.3 AKIA{'A1' * 9} AKIA{'B' * 5} {'0a' * 13}x {'f' * 23}",
             _prose(rng, 4000, "aeioustrnlmdc")]
    return found | {100 + i: (t, None, None if i % 2 else "c") for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, *row) for i, row in docs.items()], "doc_id long, text string, lang string, source string"
                          ).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df):
    return {row[0]: tuple(row) for row in df.collect()}


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode())


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_stored_token_ids(spark, folder, docs, tokenizer):
    want, start = {}, 0
    for i in sorted(docs):
        ids = [*_ids(tokenizer, docs[i][0]), 0]
        want[i] = (i, start, len(ids), _crc(ids))
        start += len(ids)
    assert _rows(queries.stored_token_ids(spark, folder)) == want


def test_packed_sequences(spark, folder, docs, tokenizer):
    pieces = queries.packed_sequences(spark, folder).collect()
    for i, (text, _, _) in docs.items():
        ids = [*_ids(tokenizer, text), 0]
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.piece for p in mine] == [*range(len(mine))] and sum(p.length for p in mine) == len(ids)
        assert all(p.length == 2048 for p in mine[1:]) and len(mine) == -(-len(ids) // 2048)
        assert all(p.ids_crc32 == _crc(ids[p.start:p.start + p.length]) for p in mine)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048


def _groups(text, tokenizer, pieces, a_bytes, b_bytes):
    """Walk along both token lists and close a group wherever they end together."""
    whole = (" " + text).encode() if text else b""
    a, b = ([], []) if not text else (_ids(tokenizer, " " + text), pieces.encode(text))
    if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
        return []
    groups, mine, theirs, at, other = [], [], [], 0, 0
    a, b = iter(a), iter(b)
    while at < len(whole) or other < len(whole):
        if at <= other:
            mine.append(next(a))
            at += len(a_bytes(mine[-1]))
        else:
            theirs.append(next(b))
            other += len(b_bytes(theirs[-1]))
        if at == other:
            groups.append((mine, theirs))
            mine, theirs = [], []
    return groups


@pytest.mark.parametrize("limits", [{}, {"RANGE_CHARS": 300, "BORDER_CHARS": 40, "LINKS_AT_ONCE": 50, "PAIRS_PER_BLOCK": 500}])
def test_linked_vocabularies(spark, folder, docs, tokenizer, monkeypatch, limits):
    """Also with limits so small that documents are aligned in many ranges, joined in two rounds."""
    for name, value in limits.items():
        monkeypatch.setattr(tokenizer_alignment, name, value)
    if limits:
        monkeypatch.setattr(tokenizer_alignment.text_ranges, "__defaults__", (300,))
    names = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(names, "piece_bpe_32k.model"))
    table = tokenizer_alignment.tokenizer_pair(names).a_bytes

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    groups = {i: _groups(text, tokenizer, pieces, table.__getitem__, piece_bytes) for i, (text, _, _) in docs.items()}
    links = {i: [(a, b) for mine, theirs in found for a in mine for b in theirs] for i, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = {}
    for i, found in groups.items():
        written = ";".join(",".join(map(str, mine)) + "|" + ",".join(map(str, theirs)) for mine, theirs in found)
        want[i] = (i, sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links[i]),
                   sum(counts[p] == most[p[0]] for p in links[i]), sum(counts[p] for p in links[i]), _sha(written) if written else "")
    assert _rows(queries.linked_vocabularies(spark, folder)) == want
    assert not groups[106] and len(groups[103]) == 2  # the text with U+2581 is not given back, the others are


def test_secret_spans(spark, folder, docs):
    patterns = [("assign", re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
                 lambda m: len(m[2]) >= 6), ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
                ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    for i, found in _rows(queries.secret_spans(spark, folder)).items():
        text = docs[i][0] or ""
        base = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, real) in enumerate(patterns)
                      for m in pattern.finditer(text) if real(m))
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        assert found[1:4] == tuple(sum(b[1] == k for b in base) for k in range(3))
        assert found[4] == _sha(",".join(written)) and set(written) <= set(found[5].split(",")) | {""}


def test_document_quality(spark, folder, docs):
    for i, found in _rows(queries.document_quality(spark, folder)).items():
        text, words = docs[i][0] or "", _words(docs[i][0])
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)})
        lines = [line for line in text.split("\n") if _words(line)]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert found[1:7] == (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)),
                              len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and found[7])


def test_near_duplicate_groups(spark, folder, docs):
    sets = {}
    for i, (text, _, _) in docs.items():
        words = [w.lower() for w in _words(text)]
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in docs}
    for _ in range(5):
        for a in docs:
            for b in docs:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert _rows(queries.near_duplicate_groups(spark, folder)) == {
        i: (i, len(sets[i]), group[i], group[i] == i) for i in docs}


def test_repeated_passages(spark, folder, docs):
    seen, want = set(), {}
    for i in sorted(docs):
        data = (docs[i][0] or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        removed = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (i, len(data), len(removed), sum(k - 1 not in removed for k in removed),
                   _sha(bytes(byte for k, byte in enumerate(data) if k not in removed)))
    assert _rows(queries.repeated_passages(spark, folder)) == want


def test_document_languages(spark, folder, docs):
    found = _rows(queries.document_languages(spark, folder))
    assert {i: row[1] for i, row in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert all((row[2], row[3]) == ("und", 0.0) for i, row in found.items() if not any(map(str.isalpha, docs[i][0] or "")))
    assert all(row[2] == docs[i][1] and 0 < row[3] <= 1 for i, row in found.items() if row[1] and docs[i][1])


def test_source_mix(spark, folder, docs):
    sizes = defaultdict(int)
    for text, _, source in docs.values():
        sizes[source] += len(_words(text))
    weights = {source: (1, 2, 3)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(sizes)
    while True:  # those above their cap get it, and the others share what is left
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    taken = defaultdict(int)
    for i, size, source_size, goal, words in _rows(queries.source_mix(spark, folder)).values():
        source = docs[i][2]
        assert (size, source_size) == (len(_words(docs[i][0])), sizes[source]) and goal == pytest.approx(target[source])
        assert words <= 3 * size and (size == 0 or words % size == 0)
        taken[source] += words
    # Documents are taken whole, so a source can miss its target by as much as its longest one.
    longest = {s: max(len(_words(text)) for text, _, source in docs.values() if source == s) for s in sizes}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)


def test_article_texts(spark, tmp_path):
    article = "<article><h1>A long day &amp; night</h1><p>It was   a quiet morning in the old town.</p>"
    pages = [(1, "u1", f"<nav><a href=/>Home</a></nav>{article}</article><footer>© 2020</footer>"), (2, "u2", None), (3, "u3", ""),
             (4, "u4", f"{article}<script>var tracker = 1; track(tracker);"), (4, "u4", "<p")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    text = "A long day & night\n\nIt was a quiet morning in the old town."
    assert sorted(map(tuple, queries.article_texts(spark, str(tmp_path)).collect())) == sorted([
        (1, "u1", text, len(text)), (2, "u2", "", 0), (3, "u3", "", 0), (4, "u4", text, len(text)), (4, "u4", "", 0)])


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=3)] for i in range(120)} | {
        150: None, 200: [None, 1.0, 1.0], 250: [float("nan"), 1.0, 1.0], 300: [0.0, -0.001, 2.0]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items() if i not in (150, 200, 250)}
    want = [(q, n, i, -s) for q in whole if q % 50 == 0 for n, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == sorted(want)
