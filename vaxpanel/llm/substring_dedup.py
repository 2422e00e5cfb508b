"""Remove passages that repeat what an earlier document says.

A byte goes if it lies in a string of ``DEPTH`` bytes that also occurs in a document
with a smaller id.  Whole texts are compared, byte by byte; matches never cross
documents and are judged on the input, not on what is left.

Strings that long repeat exactly where a suffix array, sorted to that depth, has
equal neighbours.  Sorting every suffix of a corpus would move many times its size,
so a lossless filter comes first:

1. Each window of ``DEPTH`` bytes names one of the shorter strings in it (the one with
   the least hash) as its anchor.  Equal windows have equal anchors.  Only anchors
   that occur in several documents go on, with the few windows that name them.
2. Windows with the same anchor meet in one task and are sorted by radix, most
   significant digit first, eight bytes a pass.  Suffixes alone in their group drop
   out after each pass; the groups left after the last are the repeated windows.
   Each learns the least document that holds it.
3. Every document gets back which of its windows to remove.

Documents are dealt into blocks of bounded size, which exchange packed arrays, and a
block sends each distinct passage once, however many of its documents hold it.  An
anchor that very many documents hold may stand in ever new surroundings.  Its windows are
therefore dealt one by one, by all their bytes, so that a task gets each of them at most
once from a block.

Defined results: null texts count as empty; rows with the same id never remove each
other's text; rows without an id come after all others; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 50
ANCHOR_BYTES = 24
#: Text that one block of documents holds on average.
BLOCK_BYTES = 4_000_000
#: A block counts once for an anchor it has, and once more for every so many documents that hold it.
DOCUMENTS_COUNTED = 50
#: The windows of an anchor that counts more often than this don't meet in one task.
CROWDED = 10_000
_SPREAD = DEPTH - ANCHOR_BYTES + 1
_NO_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)
_PACKED = "block long, bucket long, step int, packed binary"


def _eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number in big-endian order."""
    words = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        count = (len(data) - shift) // 8
        words[shift::8] = np.frombuffer(data, ">u8", count, shift)[:len(words[shift::8])]
    return words


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of windows that name the same anchor: first window, last window, hash of the anchor."""
    if len(data) < DEPTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = _eight_bytes(data)
    count = len(data) - ANCHOR_BYTES + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(0, ANCHOR_BYTES, 8):
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    least, width = (hashes & ~_LOW) | np.arange(count, dtype=np.uint64), 1
    while width < _SPREAD:
        step = min(width, _SPREAD - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    named = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.r_[True, named[1:] != named[:-1]])
    return first, np.r_[first[1:], len(named)] - 1, hashes[named[first]]


def _dealt_singly(data: bytes, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
                  crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same runs of windows, but those of crowded anchors cut into single windows named by all their bytes."""
    many = np.isin(anchor, crowded)
    if not many.any():
        return first, last, anchor
    single = np.concatenate([np.arange(s, e + 1) for s, e in zip(first[many], last[many], strict=True)])
    names = np.array([xxhash.xxh3_64_intdigest(data[s:s + DEPTH]) for s in single.tolist()], np.uint64)
    return np.r_[first[~many], single], np.r_[last[~many], single], np.r_[anchor[~many], names]


def repeated_windows(text: bytes, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which windows of ``DEPTH`` bytes also belong to a smaller owner, by depth-limited radix sort."""
    words = _eight_bytes(text + bytes(8))
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, DEPTH, 8):
        digit = words[starts[live] + depth]
        if depth + 8 > DEPTH:
            digit >>= np.uint64(8 * (depth + 8 - DEPTH))
        order = np.lexsort((digit, group))
        digit, group, live = digit[order], group[order], live[order]
        new = np.r_[True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])][:len(live)]
        group = np.cumsum(new) - 1
        together = np.bincount(group, minlength=1)[group] > 1
        live, group = live[together], group[together]
    repeated = np.zeros(len(starts), bool)
    if len(live):
        new = np.r_[True, group[1:] != group[:-1]]
        least = np.minimum.reduceat(owners[live], np.flatnonzero(new))
        repeated[live] = least[np.cumsum(new) - 1] < owners[live]
    return repeated


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The positions that each bucket gets."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), part


class _Block:
    """The documents of a block, in the order of their ids, and the passages that may repeat.

    ``received`` says which anchors other blocks have too; without it none counts as such.
    """

    def __init__(self, docs: pa.Table, buckets: int, received: pa.Table | None = None):
        self.buckets = buckets
        ids = docs["doc_id"].fill_null(_NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.data = [(docs["text"][int(i)].as_py() or "").encode("utf-8", "surrogatepass") for i in self.order]
        found = [anchors(data) for data in self.data]
        own = [np.unique(values) for _, _, values in found] or [np.zeros(0, np.uint64)]
        values, holders = np.unique(np.concatenate(own), return_counts=True)
        self.values, self.holders = values, holders
        several, crowded = holders > 1, np.zeros(len(values), bool)
        elsewhere = {} if received is None else _answers(received, step=1)
        for bucket, part in self.anchors_by_bucket():
            if bucket in elsewhere:
                marks = np.unpackbits(np.frombuffer(elsewhere[bucket], np.uint8), count=2 * len(part)).astype(bool)
                several[part] |= marks[::2]
                crowded[part] = marks[1::2]
        wanted, crowded = values[several], values[crowded]
        every = np.concatenate([anchor for _, _, anchor in found] or [wanted])
        marks = np.split(np.isin(every, wanted), np.cumsum([len(anchor) for _, _, anchor in found])[:-1])
        #: Distinct passages in order of appearance: text -> (number, anchor, first document).
        self.passages: dict[bytes, tuple[int, int, int]] = {}
        #: Of each document the first windows and the numbers of its passages.
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        for doc_id, data, runs, marked in zip(self.ids.tolist(), self.data, found, marks, strict=True):
            first, last, anchor = _dealt_singly(data, *(column[marked] for column in runs), crowded)
            numbers = [self.passages.setdefault(data[s:e + DEPTH], (len(self.passages), a, doc_id))[0]
                       for s, e, a in zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True)]
            self.held.append((first, np.array(numbers, np.int64)))

    def anchors_by_bucket(self) -> Iterator[tuple[int, np.ndarray]]:
        return _by_bucket((self.values % np.uint64(self.buckets)).astype(np.int64))

    def passages_by_bucket(self) -> Iterator[tuple[int, np.ndarray]]:
        return _by_bucket(np.array([a % self.buckets for _, a, _ in self.passages.values()], np.int64))


def _packed(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    block, bucket, step, packed = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table([pa.array(block, pa.int64()), pa.array(bucket, pa.int64()), pa.array(step, pa.int32()),
                     pa.array(packed, pa.binary())], names=["block", "bucket", "step", "packed"])


def _answers(received: pa.Table, step: int) -> dict[int, bytes]:
    """What each bucket says about the anchors (step 1) or passages (step 2) that it got from a block."""
    return {bucket: packed.as_py() for bucket, of, packed in zip(
        received["bucket"].to_pylist(), received["step"].to_pylist(), received["packed"], strict=True) if of == step}


def _send_anchors(docs: pa.Table, buckets: int) -> pa.Table:
    """The distinct anchors of a block, one row for each bucket, followed by those that count more than once.

    The upper half of each hash is enough: where two anchors of a bucket share it, a few
    passages more are compared.
    """
    block = _Block(docs, buckets)
    halves = (block.values >> np.uint64(32)).astype(np.uint32)
    more = block.holders // DOCUMENTS_COUNTED
    return _packed([(docs["block"][0].as_py(), bucket, 0, np.r_[halves[part], np.repeat(halves[part], more[part])].tobytes())
                    for bucket, part in block.anchors_by_bucket()])


def _find_repeated_anchors(received: pa.Table, crowded: int) -> pa.Table:
    """For each block two bits for every anchor it sent: whether it came again, and whether it did so very often."""
    parts = [np.frombuffer(p.as_py(), np.uint32) for p in received["packed"]]
    _, position, holders = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    blocks = np.split(holders[position], np.cumsum([len(p) for p in parts])[:-1])
    return _packed([(block, bucket, 1, np.packbits(np.stack([n > 1, n > crowded], axis=1)).tobytes()) for block, bucket, n in zip(
        received["block"].to_pylist(), received["bucket"].to_pylist(), blocks, strict=True) if (n > 1).any()])


def _send_passages(docs: pa.Table, received: pa.Table, buckets: int) -> pa.Table:
    """The distinct passages of a block that may repeat, with the first document of each."""
    block = _Block(docs, buckets, received)
    texts, rows = list(block.passages), []
    owners = np.array([d for _, _, d in block.passages.values()], np.int64)
    for bucket, part in block.passages_by_bucket():
        chosen = [texts[i] for i in part]
        head = np.int64(len(part)).tobytes() + owners[part].tobytes() + bytes(map(len, chosen))
        rows.append((docs["block"][0].as_py(), bucket, 0, head + b"".join(chosen)))
    return _packed(rows)


def _sort_passages(received: pa.Table) -> pa.Table:
    """For each passage received the set of its windows that a smaller document holds, as bits.

    Passages that several blocks sent are sorted once, for the least document that holds them.
    """
    known: dict[bytes, int] = {}
    numbers, owners, counts = [], [], []
    for packed in received["packed"]:
        data = packed.as_py()
        n = int(np.frombuffer(data, np.int64, 1)[0])
        owners.append(np.frombuffer(data, np.int64, n, 8))
        edges = 8 + 9 * n + np.r_[0, np.cumsum(np.frombuffer(data, np.uint8, n, 8 + 8 * n), dtype=np.int64)]
        numbers += [known.setdefault(data[start:end], len(known)) for start, end in pairwise(edges.tolist())]
        counts.append(n)
    number, owner = np.array(numbers, np.int64), np.concatenate(owners)
    least = np.full(len(known), _NO_ID)
    np.minimum.at(least, number, owner)
    length = np.array([len(text) for text in known], np.int64)
    windows = length - DEPTH + 1
    first = np.cumsum(windows) - windows
    within = np.arange(windows.sum()) - np.repeat(first, windows)
    starts = np.repeat(np.cumsum(length) - length, windows) + within
    repeated = repeated_windows(b"".join(known), starts, np.repeat(least, windows))
    bits = np.add.reduceat(repeated.astype(np.int64) << within, first)
    bits = np.where(least[number] < owner, (1 << windows[number]) - 1, bits[number]).astype(np.int32)
    return _packed([(block, bucket, 2, part.tobytes()) for block, bucket, part in zip(
        received["block"].to_pylist(), received["bucket"].to_pylist(), np.split(bits, np.cumsum(counts)[:-1]), strict=True)])


def _removed_bytes(length: int, first: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which bytes the marked windows cover; ``bits`` marks windows from ``first`` on."""
    run, offset = np.nonzero((bits[:, None] >> np.arange(_SPREAD)) & 1)
    change = np.zeros(length + 1, np.int64)
    start = first[run] + offset
    change[start] += 1
    np.subtract.at(change, start + DEPTH, 1)
    return np.cumsum(change[:-1]) > 0


def _cut(docs: pa.Table, received: pa.Table, buckets: int) -> pa.Table:
    """Every document of a block with its removed spans and what is left."""
    block = _Block(docs, buckets, received)
    answers = _answers(received, step=2)
    bits = np.zeros(len(block.passages), np.int64)
    for bucket, part in block.passages_by_bucket():
        bits[part] = np.frombuffer(answers[bucket], np.int32)
    owner = np.array([d for _, _, d in block.passages.values()], np.int64)
    whole = np.array([(1 << (len(text) - DEPTH + 1)) - 1 for text in block.passages], np.int64)
    spans, kept = [], []
    for doc_id, data, (first, numbers) in zip(block.ids, block.data, block.held, strict=True):
        # A passage that an earlier document of the block holds goes as a whole.
        windows = np.where(owner[numbers] < doc_id, whole[numbers], bits[numbers])
        removed = _removed_bytes(len(data), first, windows)
        edges = np.flatnonzero(np.diff(np.r_[False, removed, False].astype(np.int8))).reshape(-1, 2)
        spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
        kept.append(np.frombuffer(data, np.uint8)[~removed].tobytes() if len(edges) else data)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([docs["doc_id"].take(pa.array(block.order)), pa.array([len(d) for d in block.data], pa.int64()),
                     pa.array(spans, span), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, the ``removed`` spans (start, end) and the bytes ``kept``.

    Ids are longs.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, crowded = size // BLOCK_BYTES + 1, CROWDED
    # The text takes part, so that rows without an id are spread out as well.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    blocked = texts.select(block.alias("block"), "doc_id", "text").groupBy("block")
    repeated = (blocked.applyInArrow(lambda t: _send_anchors(t, blocks), _PACKED)
                .groupBy("bucket").applyInArrow(lambda t: _find_repeated_anchors(t, crowded), _PACKED))
    marked = (blocked.cogroup(repeated.groupBy("block"))
              .applyInArrow(lambda t, r: _send_passages(t, r, blocks), _PACKED)
              .groupBy("bucket").applyInArrow(_sort_passages, _PACKED))
    return blocked.cogroup(repeated.unionByName(marked).groupBy("block")).applyInArrow(
        lambda t, r: _cut(t, r, blocks),
        "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")
