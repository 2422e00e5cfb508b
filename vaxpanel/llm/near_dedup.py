"""Group documents whose word shingles overlap.

Two documents are linked if the Jaccard similarity of their shingle sets reaches
a threshold; a group is everything connected by links.

1. One hash function turns each document's shingles into numbers; the ``SKETCH``
   least are its bottom-k sketch.  Documents with equal sets are one class from
   here on.
2. Inverted lists hold the classes by retained value.  Linked documents share most
   of their sketches, so a class only enters the lists of its rarest values: as
   many as it takes to meet every partner that shares the least overlap to expect.
   A line that a third of all documents share is among nobody's rarest values.
3. The lists of one least member make a cluster.  Inside it the sketch of the
   union estimates each similarity, and pairs that may pass are decided on the
   full sets.  Clusters too large for one task are cut into blocks and every two
   blocks meet.  A task reports which members hang together, not pairs.
4. Connected components join the reports.

The least overlap lies four standard deviations below the expected one, so a link
is missed with a probability below 1 in 10,000, at the threshold itself; groups
usually hold more than one path between two documents.

Defined results: texts with fewer words than a shingle have their word sequence as
only shingle; null texts and those without words have an empty set and no links;
repeated rows are linked; rows without an id represent no group; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.llm.components import components
from vaxpanel.session import cut_lineage

SKETCH = 64
#: Members of a cluster that one block holds; a task compares two blocks.
BLOCK = 1500
_MIX = 0x9E3779B97F4A7C15


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    windows = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(_MIX) + hashes[i:i + len(windows)]
    windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(windows ^ (windows >> np.uint64(32)))


def signatures(docs: DataFrame, words_per_shingle: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set and its ``sketch``, both null for an empty set."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), *T.StructType.fromDDL(
        "n_shingles bigint, digest binary, sketch array<bigint>")])

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(found[:SKETCH].view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(signed, schema)


def _clusters(classes: DataFrame, percent: int) -> DataFrame:
    """``leader`` and ``member`` of every cluster of two or more classes that may hold links.

    ``classes`` has ``member`` (its representative), ``n_shingles`` and ``sketch``.
    """
    share = percent / 100
    share -= 4 * math.sqrt(share * (1 - share) / SKETCH)
    # A smaller set can't reach the threshold with a different one.
    retained = (classes.where(F.col("n_shingles") * (100 - percent) >= percent)
                .select("member", F.size("sketch").alias("kept"), F.explode("sketch").alias("value")))
    common = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    by_rarity = (retained.join(common, "value").groupBy("member", "kept")
                 .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared")))
    # Values that nobody else holds come first in the order and take up places.
    places = F.col("kept") - F.ceil(F.col("kept") * share) + 1 - (F.col("kept") - F.size("shared"))
    lists = cut_lineage(by_rarity.where(places > 0).select(
        "member", F.explode(F.slice("shared", F.lit(1), places.cast("int"))).alias("held"))
        .select("member", "held.value"))
    leaders = lists.groupBy("value").agg(F.min("member").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return lists.join(leaders, "value").select("leader", "member").distinct()


def _in_blocks(clusters: DataFrame) -> DataFrame:
    """``clusters`` with each member once for every two blocks (``x``, ``y``) that it must take part in."""
    sizes = clusters.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own"))
    pairs = pairs.otherwise(F.transform(others, lambda b: F.struct(
        F.least("own", b).alias("x"), F.greatest("own", b).alias("y"))))
    return (clusters.join(sizes, "leader").withColumn("own", own)
            .select("leader", "member", F.explode(pairs).alias("pair")).select("leader", "member", "pair.x", "pair.y"))


class _Postings:
    """Which rows hold each value, to count at once what one row shares with all others."""

    def __init__(self, sets: list[np.ndarray]):
        self.rows = len(sets)
        self.bounds = np.cumsum([0, *map(len, sets)])
        _, self.values = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self.values, kind="stable")
        self.holders = np.repeat(np.arange(self.rows), np.diff(self.bounds))[order]
        self.starts = np.r_[0, np.cumsum(np.bincount(self.values))]

    def shared_with(self, row: int) -> np.ndarray:
        mine = self.values[self.bounds[row]:self.bounds[row + 1]]
        lists = [self.holders[s:e] for s, e in zip(self.starts[mine], self.starts[mine + 1], strict=True)]
        return np.bincount(np.concatenate(lists), minlength=self.rows)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that links connect it with.

    Pairs already connected are not compared again.  The others are compared on
    the sketch of their union, and on the full sets if that comes near.
    """
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH] for s in sets]
    reach = np.array([s[SKETCH - 1] if len(s) >= SKETCH else np.iinfo(np.uint64).max for s in sets], np.uint64)
    padded = np.full((len(sets), SKETCH), np.iinfo(np.uint64).max, np.uint64)
    for i, sketch in enumerate(sketches):
        padded[i, :len(sketch)] = sketch
    kept = np.array([len(s) for s in sketches])
    retained, full = _Postings(sketches), _Postings(sets)
    share = percent / 100
    margin = 5 * math.sqrt(share * (1 - share) / SKETCH)
    for i in range(len(sets) - 1):
        open_ = group != group[i]
        open_[:i] = False
        if not open_.any():
            continue
        both = retained.shared_with(i)
        # Below the lesser reach both sketches are complete.
        mine = np.searchsorted(sketches[i], np.minimum(reach[i], reach), side="right")
        theirs = np.minimum(kept, (padded <= reach[i]).sum(axis=1))
        if not (open_ & (both >= (share - margin) * (mine + theirs - both))).any():
            continue
        common = full.shared_with(i)
        linked = open_ & (100 * common >= percent * (sizes + sizes[i] - common))
        for g in np.unique(group[linked]):
            low, high = sorted((g, group[i]))
            group[group == high] = low
    return group


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least id of its group) of every document.

    Documents are linked at a similarity of ``percent`` or more.  Ids are longs.
    """
    signed = cut_lineage(signatures(docs, words_per_shingle, id_column, text_column))
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    clusters = cut_lineage(_clusters(classes.where("member IS NOT NULL"), percent))

    wanted = clusters.select(F.col("member").alias(id_column)).distinct()
    texts = docs.select(id_column, text_column).join(wanted, id_column, "left_semi")

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_per_shingle).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["member", "shingles"])

    sets = texts.mapInArrow(with_sets, "member long, shingles binary")

    def connected(cluster: pa.Table) -> pa.Table:
        members = cluster["member"].to_numpy()
        order = np.argsort(members, kind="stable")
        found = [np.frombuffer(s.as_py(), np.uint64) for s in cluster["shingles"].take(pa.array(order))]
        members = members[order]
        group = linked_groups(found, percent)
        joined = group != np.arange(len(group))
        return pa.table([members[joined], members[group[joined]]], names=["a", "b"])

    edges = (_in_blocks(clusters).join(sets, "member").groupBy("leader", "x", "y")
             .applyInArrow(connected, "a long, b long"))
    found = components(edges)
    grouped = (classes.select("digest", "member").join(found, F.col("member") == F.col("node"), "left")
               .select("digest", F.coalesce("component", "member").alias("component")))
    return (signed.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
