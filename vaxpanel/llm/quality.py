"""Reject texts that compress too well or too badly.

Repetitive text shrinks far more under zstandard than prose does, and random or
encoded data shrinks less.  The ratio of size to compressed size grows with the length,
so it is held against limits for texts of like length, for the whole document and for
every chunk of ``CHUNK_BYTES``, so that a bad passage in a long document is found too.

The limits are learned from texts labelled good: they leave out the hundredth with the
least and the hundredth with the greatest ratios, and then give way a little, more so
where few texts are known.  Lengths without any such text only have the wide limits of ``BANDS``.

The job also counts words, symbols, repeated lines and repeated eight-word
windows.  Documents of under 20 words, or with over 30 % of their words in
repeated windows, fail before compression is looked at.

Defined results: a null or empty text has no words and fails; words are runs
without ASCII white space; rows with the same id are judged one by one; an empty table
gives an empty result, and labels of unknown documents are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.session import cut_lineage

CHUNK_BYTES = 4096
#: From this many bytes on: the least and the greatest ratio of prose, if nothing better is known.
BANDS = ((0, 0.0, 3.0), (200, 1.05, 3.0), (1000, 1.3, 3.5), (4000, 1.5, 4.0), (20000, 1.6, 5.0))
#: The share of good texts beyond each learned limit, and how far a limit gives way: at least, and for a single text.
BEYOND_LIMIT = 0.01
LEAST_SLACK, SLACK_OF_ONE = 0.05, 0.5
#: Ratios are counted in steps of this size.
STEP = 0.01
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(WINDOW)], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside eight-word windows that occur twice or more, the first included.

    Window hashes name the candidates, which are then compared word by word.
    """
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i:i + n] * _MIX[i] for i in range(WINDOW))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    candidates = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    texts = [tuple(words[i:i + WINDOW]) for i in candidates]
    counts = Counter(texts)
    covered = np.zeros(len(words) + 1, np.int64)
    for start, text in zip(candidates, texts, strict=True):
        if counts[text] > 1:
            covered[start] += 1
            covered[start + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def length_class(size: int) -> int:
    """Texts of one class differ in length by a factor of less than the square root of two."""
    return int(2 * math.log2(size)) if size else 0


def compression_ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> list[tuple[int, float]]:
    """(length class, ratio) of the whole text and of each chunk of a longer one."""
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    return [(length_class(len(part)), len(part) / len(compressor.compress(part))) for part in [data, *chunks] if part]


def default_limits(length: int) -> tuple[float, float]:
    """The limits of ``BANDS`` for a length class."""
    return next(band[1:] for band in reversed(BANDS) if 2 ** ((length + 1) / 2) > band[0])


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> dict[str, object]:
    """Counts of one text, whether it fails by them, and its compression ratios."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, repeated = len(words), repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
    return {
        "n_words": n,
        "word_chars": len(text) - sum(data.count(c) for c in WHITE),
        "n_symbols": sum(data.count(c) for c in SYMBOLS),
        "n_dup_lines": _repeated_lines(data),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "ratios": [] if failed else [{"length": n, "ratio": r} for n, r in compression_ratios(data, compressor)],
    }


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and what :func:`measure` finds."""
    schema = T.StructType([docs.schema[id_column], *[T.StructField(c, T.LongType()) for c in _COUNTS],
                           *T.StructType.fromDDL("base_failed boolean, ratios array<struct<length: int, ratio: double>>")])
    types = {"base_failed": pa.bool_(), "ratios": pa.list_(pa.struct([("length", pa.int32()), ("ratio", pa.float64())]))}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [measure(text.as_py(), compressor) for text in batch.column(1)]
            columns = [pa.array([row[f.name] for row in rows], types.get(f.name, pa.int64())) for f in schema.fields[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(measured, schema)


def learn_limits(good: DataFrame) -> dict[int, tuple[float, float]]:
    """The least and greatest ratio for each length class, from the measured rows of all good texts."""
    ratios = good.select(F.inline("ratios")).groupBy("length", F.round(F.col("ratio") / STEP).alias("steps")).count()
    found: defaultdict[int, list[tuple[float, int]]] = defaultdict(list)
    for length, steps, count in ratios.collect():  # a few hundred ratios for each class
        found[length].append((steps * STEP, count))
    limits = {}
    for length, counted in found.items():
        values, counts = np.array(sorted(counted)).T
        places = np.cumsum(counts)
        slack = LEAST_SLACK + SLACK_OF_ONE / places[-1]
        low, high = np.searchsorted(places, [BEYOND_LIMIT * places[-1], (1 - BEYOND_LIMIT) * places[-1]])
        limits[length] = (float(values[low] - slack), float(values[high] + slack))
    return limits


def quality_verdicts(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``.

    ``labels`` has the ids of some documents and their ``quality``, 1 for good.
    """
    measured = measure_texts(docs, id_column, text_column)
    learned = {}
    if labels is not None:
        measured = cut_lineage(measured)  # small, and read twice
        good = labels.where("quality = 1").select(id_column).distinct()
        learned = learn_limits(measured.where("NOT base_failed").join(good, id_column, "left_semi"))
    limits = F.array(*[F.array(*map(F.lit, learned.get(n, default_limits(n)))) for n in range(64)])
    fits = F.forall("ratios", lambda part: part.ratio.between(limits[part.length][0], limits[part.length][1]))
    return measured.select(id_column, *_COUNTS, "base_failed", (~F.col("base_failed") & fits).alias("kept"))
