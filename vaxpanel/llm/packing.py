"""Pack tokenized documents into as few fixed-length sequences as possible.

How many pieces there are of each length decides the packing, so it is planned on
that histogram alone, whatever the number of documents:

1. patterns of two or three lengths that fill a sequence exactly are enumerated;
2. non-negative least squares fits how often to repeat each of them so that
   together they use up the histogram;
3. the repeats are rounded to whole numbers, and the pieces left over are packed
   by best fit, longest first.

Each piece then finds its place by its rank among the pieces of its length.  The
ranks are counted per task of the tokenized table and added up, so a length that
many copies share is spread over many tasks.

Defined results: a null or empty text is the end token alone; documents longer
than a sequence are cut so that only their first piece can be shorter; repeated
rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
FIT_STEPS = 400

#: How byte-level BPE cuts a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Plan = list[tuple[list[int], int]]


@cache
def byte_bpe(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file; special tokens count as plain text."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_starts(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document begin; only the first can be shorter than ``size``."""
    return [0, *range((tokens - 1) % size + 1, tokens, size)]


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: none) that occur and together fill a sequence."""
    size = len(histogram) - 1
    a, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(1, size // 2 + 1), indexing="ij")
    tried = (a <= b) & (size - a - b >= b)
    rows = np.stack([a[tried], b[tried], size - a[tried] - b[tried]], axis=1)
    there = histogram > 0
    there[0] = True
    return rows[there[rows].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose lengths come nearest to the histogram, by accelerated projected gradient."""
    def lengths_used(repeats: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(column, repeats, len(histogram)) for column in patterns.T)
        used[0] = 0
        return used

    def per_pattern(lengths: np.ndarray) -> np.ndarray:
        return lengths[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = per_pattern(lengths_used(probe))
        curvature = np.linalg.norm(probe)
        probe /= curvature
    target = histogram.astype(float)
    target[0] = 0
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        step = np.maximum(0, ahead - per_pattern(lengths_used(ahead) - target) / (1.01 * curvature))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = step + (pace - 1) / next_pace * (step - repeats)
        repeats, pace = step, next_pace
    return repeats


def best_fit(histogram: np.ndarray) -> Plan:
    """Place the pieces of each length, longest first, where the least room is left.

    Sequences that look alike are kept as one entry with a count.
    """
    size = len(histogram) - 1
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)

    def place(pieces: list[int], free: int, length: int, each: int, sequences: int) -> None:
        if sequences:
            room[free - each * length].append((pieces + [length] * each, sequences))

    for length in range(size, 0, -1):
        left = int(histogram[length])
        for free in sorted(f for f in room if f >= length and room[f]):
            while left and room[free]:
                pieces, sequences = room[free].pop()
                each = min(free // length, left)
                full = min(sequences, left // each)
                place(pieces, free, length, each, full)
                left -= full * each
                sequences -= full
                if sequences and left:
                    place(pieces, free, length, left, 1)
                    sequences, left = sequences - 1, 0
                if sequences:
                    room[free].append((pieces, sequences))
        each = size // length
        place([], size, length, each, left // each)
        if left % each:
            place([], size, length, left % each, 1)
    return [entry for entries in room.values() for entry in entries]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """(lengths in one sequence, number of such sequences) that place every piece of the histogram.

    ``histogram[n]`` is the number of pieces of ``n`` tokens; the last entry is a full sequence.
    """
    left = histogram.copy()
    plan: Plan = []
    patterns = exact_patterns(histogram)
    if len(patterns):
        totals = np.rint(np.cumsum(fit_repeats(patterns, histogram))).astype(np.int64)
        for row, wanted in zip(patterns.tolist(), np.diff(totals, prepend=0).tolist(), strict=True):
            lengths = [n for n in row if n]
            repeats = min(wanted, *(int(left[n]) // lengths.count(n) for n in lengths)) if wanted else 0
            if repeats > 0:
                plan.append((lengths, repeats))
                for n in lengths:
                    left[n] -= repeats
    return plan + best_fit(left)


def _slots(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: who of a length goes where."""
    ranks: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rows.append((n, ranks[n], first, offset))
            ranks[n] += repeats
            offset += n
        first += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def tokenize(docs: DataFrame, rank_file: str, size: int, id_column: str, text_column: str) -> DataFrame:
    """The pieces of every document with their checksum, and the task that made them."""
    schema = T.StructType([docs.schema[id_column], T.StructField("piece", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")],
                           T.StructField("task", T.IntegerType())])

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_bpe(rank_file), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple[int, ...]] = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or ""), END_ID).astype("<u4")
                starts = piece_starts(len(ids), size)
                rows += [(i, n, s, e - s, zlib.crc32(ids[s:e].tobytes()))
                         for n, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
            at, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, rest),
                 pa.array(np.full(len(at), task, np.int32))], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(tokenized, schema)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every machine; without it
    the environment variable TOKENIZER_DIR names the folder.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_lineage(tokenize(docs, rank_file, size, id_column, text_column))
    counts = pieces.groupBy("length", "task").count()
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[row[0]] = row[1]
    slots = _slots(plan_sequences(histogram))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    within = Window.partitionBy("length", "task").orderBy(id_column, "piece")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1).join(first_ranks, ["length", "task"])
              .select(id_column, "piece", "start", "length", "ids_crc32",
                      (F.col("first_rank") + F.col("rank")).alias("rank")))
    schema = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], names=schema.names)

    return ranked.mapInArrow(placed, schema)
