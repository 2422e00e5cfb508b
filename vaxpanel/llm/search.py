"""Exact top-k search by inner product over all rows.

Queries and candidates are cut into blocks of bounded size and every query block
meets every candidate block in one group, so memory does not grow with either
side.  Inside a group the candidates are turned into postings, one list of
(candidate, weight) per vector component.  Term after term, the non-zero weights of
a query scatter their weighted postings into one dense row of scores.  Partition
selection keeps the k best of each block, and the best of all blocks are merged.

Defined results: an id stands for one item.  If several different vectors carry
it, its score is the best of theirs, and a query never finds its own id.
Repeated rows count once.  Missing trailing components are zero.  Null vectors
and those holding null or non-finite components take no part, nor do rows
without an id.  Ties go to the smaller id.  An empty side gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 8192


def floor_scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component x, taken as double; null if a component is null or not finite."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)

    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, usable), F.transform(doubles, lambda x: F.floor(x * float(scale))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, filled up with zeros."""
    column = vectors.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, candidate id, score) of the ``k`` best candidates of each query; ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    postings = []
    for weights in np.ascontiguousarray(candidates.T):
        holders = np.flatnonzero(weights)
        # Where many candidates have the term, adding zeros to the others costs less than looking up places.
        postings.append((None, weights) if 4 * len(holders) > len(ids) else (holders, weights[holders]))
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    names = ids[starts]
    for query_id, query in zip(query_ids, queries, strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query):
            holders, weights = postings[term]
            if holders is None:
                scores += query[term] * weights
            else:
                scores[holders] += query[term] * weights
        # An id that several vectors carry has the best score of these.
        best = scores if len(starts) == len(ids) else np.maximum.reduceat(scores, starts)
        kept = np.flatnonzero(names != query_id)
        if len(kept) > k:
            others = best[kept]
            kept = kept[others >= np.partition(others, len(kept) - k)[len(kept) - k]]
        for i in kept[np.lexsort((names[kept], -best[kept]))[:k]]:
            yield int(query_id), int(names[i]), int(best[i])


def _blocks(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``vec_id`` (long) and ``vector`` (array of longs).
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct()

    queries, candidates = usable(queries), usable(candidates)
    size = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries = queries.count()
    width = max(size[1] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    query_blocks, candidate_blocks = _blocks(n_queries, QUERIES_PER_BLOCK), _blocks(size[0], CANDIDATES_PER_BLOCK)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select("*", block(query_blocks).alias("qb"), every(candidate_blocks).alias("cb"))
    right = candidates.select("*", block(candidate_blocks).alias("cb"), every(query_blocks).alias("qb"))

    def searched(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            found = list(block_top_k(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width),
                                     held["vec_id"].to_numpy(), _matrix(held["vector"], width), k))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    by_block = (left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb"))
                .applyInArrow(searched, "query_id long, vec_id long, score long"))
    best = by_block.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
