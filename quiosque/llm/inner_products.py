"""Exact top-k search by inner product, with vectors in order of their length.

Queries and candidates are dealt into blocks, and each task compares a block of queries with a block of
candidates.  Within it the longest candidates come first, so good results are found early.  Vectors are
rotated to the principal axes of the candidates; a partial sum over the first axes, plus the product of
what is left of both lengths (Cauchy-Schwarz), bounds each score from above.  Queries and candidates with
a bound that reaches the query's k-th best score so far are multiplied as matrices, and only the pairs that
can be among the best are then computed in integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
SCALE = 1024
QUERY_BLOCK, BLOCK = 2048, 16384
AXES = 16               # of the partial sums
STEP = 1024             # candidates between two looks at the bounds


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of a block: query, candidate and score of each result."""
    lengths = np.linalg.norm(vectors, axis=1)
    by = np.argsort(-lengths)
    ids, vectors, lengths = ids[by], vectors[by], lengths[by]
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :AXES]
    part, query_part = vectors @ axes, queries @ axes
    rest = np.sqrt(np.maximum(lengths ** 2 - (part ** 2).sum(1), 0))
    query_lengths = np.linalg.norm(queries, axis=1)
    query_rest = np.sqrt(np.maximum(query_lengths ** 2 - (query_part ** 2).sum(1), 0))
    best = np.full(len(queries), -np.inf)
    found = [np.empty(0, np.int64)] * 3
    for low in range(0, len(ids), STEP):
        cut = slice(low, low + STEP)
        # rounding of the bounds stays far below one part in a million
        slack = 1 + 1e-6 * query_lengths * lengths[low]
        open_queries = np.flatnonzero(query_lengths * lengths[low] + slack >= best)
        if not len(open_queries):
            break
        bound = query_part[open_queries] @ part[cut].T + np.outer(query_rest[open_queries], rest[cut])
        near = bound + slack[open_queries, None] >= best[open_queries, None]
        rows, columns = open_queries[near.any(1)], low + np.flatnonzero(near.any(0))
        products = queries[rows] @ vectors[columns].T
        products[query_ids[rows, None] == ids[columns]] = -np.inf
        reach = best[rows]
        if len(columns) > k:
            reach = np.maximum(reach, np.partition(products, -k, axis=1)[:, -k])
        q, c = np.nonzero((products > -np.inf) & (products + slack[rows, None] >= reach[:, None]))
        q, c = rows[q], columns[c]
        scores = np.concatenate([(queries[q[i:i + 65536]] * vectors[c[i:i + 65536]]).sum(1)
                                 for i in range(0, len(q), 65536)] or [np.empty(0)]).astype(np.int64)
        found = [np.concatenate(x) for x in zip(found, (q, ids[c], scores))]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [x[order] for x in found]
        rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
        found = [x[rank < k] for x in found]
        full = rank[rank < k] == k - 1
        best[found[0][full]] = found[2][full]
    return query_ids[found[0]], found[1], found[2]


def _compare(k: int) -> Callable[[pa.Table], pa.Table]:
    def block(rows: pa.Table) -> pa.Table:
        ids, query = rows["vec_id"].to_numpy(), rows["is_query"].to_numpy()
        found = ((),) * 3
        if query.any() and not query.all():
            values = pc.list_flatten(rows["values"]).to_numpy().reshape(len(ids), -1)
            found = top_scores(ids[query], values[query], ids[~query], values[~query], k)
        return pa.table([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])
    return block


def top_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query among ``vectors`` (vec_id,
    embedding): query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.

    Components count as floor(1024 x).  Vectors with a null id, or that are null or hold a null or
    non-finite component, take no part; equal rows count once; vectors of different sizes do not meet.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
            .select("vec_id", whole.alias("values"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.size("values") > 0).distinct())
    # copies count here, which only makes the blocks smaller and needs no look at the vectors
    n, n_queries = vectors.agg(F.count("vec_id"), F.count_if(is_query)).first()
    blocks, query_blocks = n // BLOCK + 1, n_queries // QUERY_BLOCK + 1
    own = F.xxhash64("vec_id")

    def each(count: int) -> Column:
        return F.explode(F.sequence(*(F.lit(x).cast("bigint") for x in (0, count - 1))))

    def deal(part: DataFrame, a: Column, b: Column, query: bool) -> DataFrame:
        return (part.withColumn("query_block", a).withColumn("block", b)
                .select(F.size("values").alias("size"), "query_block", "block", "vec_id",
                        F.lit(query).alias("is_query"), "values"))
    pairs = deal(rows.where("is_query"), F.pmod(own, F.lit(query_blocks)),
                 each(blocks), True).union(
        deal(rows, each(query_blocks),
             F.pmod(own, F.lit(blocks)), False))
    keys = ["size", "query_block", "block"]
    found = pairs.groupBy(*keys).applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
