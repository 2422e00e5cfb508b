"""Find and collapse passages that repeat a phrase over and over.

A run is a stretch of words that repeats with a period ``q`` (words ``q`` apart are
equal), at least ``REPEATS`` times and ``LEAST_WORDS`` words long, and that can't be
extended on either side.  Its period is the smallest one it has.

Such a run holds, near its start, a whole block of ``2^k >= q`` words from a grid of
half that step, and the block comes again exactly ``q`` words later.  So every block of
every length on the grid asks for its next occurrence within its own length; the
distance is a candidate period, which is then checked against the words on both sides.
The next occurrence is a range-successor query on a wavelet matrix over the suffix
array: of all places where the block occurs, which are neighbours in the array, the
smallest behind the block.

Words of a run recur within one period, so most text can't hold any run.  Only stretches
in which every word comes again within a third of the stretch are searched; they include
all runs but for their last period.

Defined results: words are parted by ASCII white space; a null, empty or blank text has
no runs and collapses to an empty text; rows that share an id are read one by one; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPEATS = 4
LEAST_WORDS = 6
#: Texts are searched together until they have this many words.
WORDS_AT_ONCE = 1 << 18

Run = tuple[int, int, int]


def _distance_to_next(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How many words later each word comes again in its document; a huge number if it doesn't."""
    order = np.lexsort((words, document))
    later, earlier = order[1:], order[:-1]
    same = (words[later] == words[earlier]) & (document[later] == document[earlier])
    distance = np.full(len(words), np.iinfo(np.int64).max // REPEATS)
    distance[earlier[same]] = later[same] - earlier[same]
    return distance


def repetitive_stretches(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that can hold runs: (start, end) with one period's length added at the end.

    The stretches are cut until every word comes again within a third of its stretch, or
    a few times at most; whatever is left over is searched in vain, but nothing is lost.
    """
    distance = _distance_to_next(words, document)
    fits = distance < len(words)
    starts = ends = np.zeros(0, np.int64)
    for _ in range(2 * len(words).bit_length() if len(words) else 0):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], fits, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        lengths = ends - starts
        room = np.zeros(len(words), np.int64)
        room[fits] = np.repeat(np.where(lengths < LEAST_WORDS - 1, 0, lengths), lengths)
        still = fits & ((REPEATS - 1) * distance <= room)
        if still.sum() == fits.sum():
            break
        fits = still
    document_ends = np.searchsorted(document, document[starts], side="right")
    return list(zip(starts.tolist(), np.minimum(document_ends, ends + (ends - starts) // (REPEATS - 1)).tolist(), strict=True))


class SuffixArray:
    """Suffixes sorted by their first ``2^(levels-1)`` symbols, with the place of every shorter block.

    ``first[k][i]`` is where the suffixes begin that share the ``2^k`` symbols from ``i`` on, and
    ``count[k][i]`` how many there are.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        n = len(symbols)
        self.first, self.count = [], []
        key = symbols
        for level in range(levels):
            self.order = np.argsort(key, kind="stable")
            ranked = key[self.order]
            begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            sizes = np.diff(np.append(begins, n))
            rank, count = np.empty(n, np.int64), np.empty(n, np.int64)
            rank[self.order], count[self.order] = np.repeat(begins, sizes), np.repeat(sizes, sizes)
            self.first.append(rank)
            self.count.append(count)
            # Suffixes that end before the second half sort first; their symbols are unique by construction.
            half = 1 << level
            key = rank * (n + 1)
            key[:max(0, n - half)] += rank[half:] + 1


class WaveletMatrix:
    """The values of an array by their bits, highest first, to count and select within any range of it."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros_before = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros_before.append(np.append(0, np.cumsum(zero)))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each range ``low:high`` the smallest value greater than ``above``; -1 if there is none."""
        s, e, smaller = low, high, np.zeros(len(low), np.int64)
        bound = above + 1
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros_before, strict=True):
            one = (bound >> bit) & 1 == 1
            smaller += np.where(one, zeros[e] - zeros[s], 0)
            s, e = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (s, e))
        found = (smaller < high - low) & (bound >> self.bits == 0)
        s, e, place, value = low, high, smaller, np.zeros(len(low), np.int64)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros_before, strict=True):
            left = zeros[e] - zeros[s]
            one = place >= left
            value |= np.where(one, 1 << bit, 0)
            place = np.where(one, place - left, place)
            s, e = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (s, e))
        return np.where(found, value, -1)


def candidate_periods(words: np.ndarray, stretches: list[tuple[int, int]]) -> np.ndarray:
    """Rows (place, period) where a block of the grid comes again within its own length."""
    if not stretches:
        return np.zeros((0, 2), np.int64)
    lengths = np.array([e - s for s, e in stretches])
    starts = np.cumsum(lengths + 1) - lengths - 1
    # The stretches one after another, each closed by a symbol that occurs nowhere else.
    symbols = np.concatenate([np.append(words[s:e], -1 - i) for i, (s, e) in enumerate(stretches)])
    origin = np.concatenate([np.arange(s, e + 1) for s, e in stretches])
    inside = np.arange(len(symbols)) - np.repeat(starts, lengths + 1)
    room = np.repeat(lengths, lengths + 1) - inside
    levels = max(1, int(lengths.max() // REPEATS).bit_length() + 1)
    suffixes = SuffixArray(symbols, levels)
    matrix = WaveletMatrix(suffixes.order)
    found = []
    for level in range(levels):
        size = 1 << level
        block = np.flatnonzero((inside % max(1, size // 2) == 0) & (room >= size) & (suffixes.count[level] > 1))
        low = suffixes.first[level][block]
        distance = matrix.successor(low, low + suffixes.count[level][block], block) - block
        near = (distance > size // 2) & (distance <= size)
        found.append(np.stack([origin[block[near]], distance[near]], axis=1))
    return np.concatenate(found)


def _equal_for(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays agree, reading little more than these."""
    at, step, n = 0, 16, min(len(left), len(right))
    while at < n:
        differ = left[at:min(n, at + step)] != right[at:min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def runs_in(words: np.ndarray, candidates: list[tuple[int, int]]) -> list[Run]:
    """The runs (start, length, period) of one document that its candidates (place, period) lie in."""
    runs, reached = [], {}
    for place, period in sorted(candidates):
        if place < reached.get(period, 0):
            continue
        after = _equal_for(words[place:], words[place + period:])
        before = _equal_for(words[:place][::-1], words[:place + period][::-1][:place])
        reached[period] = place + after
        length = before + after + period
        if length >= max(LEAST_WORDS, REPEATS * period):
            runs.append((place - before, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and period."""
    ids: dict[bytes, int] = {}
    words = np.array([ids.setdefault(word, len(ids)) for text in texts for word in text], np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(lengths)
    document = np.repeat(np.arange(len(texts)), lengths)
    candidates: list[list[tuple[int, int]]] = [[] for _ in texts]
    found = candidate_periods(words, repetitive_stretches(words, document))
    of = document[found[:, 0]]
    for text, place, period in zip(of.tolist(), (found[:, 0] - (ends - lengths)[of]).tolist(), found[:, 1].tolist(), strict=True):
        candidates[text].append((place, period))
    return [runs_in(words[end - n:end], places) if places else []
            for places, end, n in zip(candidates, ends.tolist(), lengths.tolist(), strict=True)]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one space, each run cut to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` (start, length and period in words) and the ``collapsed`` text."""
    schema = T.StructType([docs.schema[id_column], *T.StructType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, words = [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or "").encode().split())
                words += len(texts[-1])
                if words >= WORDS_AT_ONCE or i == len(batch):
                    runs = find_runs(texts)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0)[first:i],
                        pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in found]
                                  for found in runs], run_type),
                        pa.array([collapse(*pair).decode() for pair in zip(texts, runs, strict=True)]),
                    ], names=schema.names)
                    texts, first, words = [], i, 0

    return docs.select(id_column, text_column).mapInArrow(collapsed, schema)


def run_summaries(found: DataFrame) -> DataFrame:
    """Per document of :func:`collapse_runs`: ``n_runs``, the longest run and digests of all runs and of the text left.

    Of runs of equal length the one that starts first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period, run.alias("run"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    rest = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("longest", longest["run"]).select(
        *rest, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
