"""Exact search for the vectors with the largest inner product.

The inner product of two vectors is bounded by the means and deviations of
their segments: in a segment of length m it is at most m times the product of
the means plus m times the product of the deviations.  (Equally, these give a lower
bound of the distance.)  Bounds over few long segments discard most candidates,
bounds over more and shorter ones further ones; what is left is computed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.llm.corpus import settled

#: Numbers of segments, coarse to fine.
LEVELS = (4, 8, 16)
#: Vectors in a block; a task holds one block of queries and one of candidates.
QUERIES, CANDIDATES = 4096, 16384


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows for which
    ``is_query`` holds.  Each component x becomes floor(``scale`` * x), and the score
    is the inner product, exact as long as its terms add up to less than 2**53.
    Ties go to the smaller id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; fewer ranks where there are fewer candidates.

    Vectors that are null or hold a null or non-finite component take no part, and
    vectors of different lengths aren't compared.  A query isn't matched with
    rows of its own id; where a query's id repeats, one of its rows is used.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull())
    rows = settled(rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-n_queries // QUERIES) or 1

    # Every block of queries meets every block of candidates once.
    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.select("vec_id", "vector", F.size("vector").alias("size"), block.alias(own), every.alias(other))

    queries = dealt(rows.where("query").dropDuplicates(["vec_id"]), "queries", query_blocks, "candidates", blocks)
    candidates = dealt(rows, "candidates", blocks, "queries", query_blocks)
    key = ["size", "queries", "candidates"]
    best = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(partial(_best, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _segments(vectors: np.ndarray, n: int) -> np.ndarray:
    """Means and deviations of ``n`` segments, scaled so that the product of two rows is the bound."""
    parts = []
    for part in np.array_split(vectors, n, axis=1):
        total = part.sum(axis=1)
        centred = part - (total / part.shape[1])[:, None]
        parts += [total / np.sqrt(part.shape[1]), np.sqrt(np.einsum("ij,ij->i", centred, centred))]
    return np.stack(parts, axis=1)


def _best(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """The ``k`` best of these candidates for each of these queries."""
    found: list[tuple[int, int, int]] = []
    if queries.num_rows and candidates.num_rows:
        (query_ids, asked), (ids, vectors) = _matrix(queries), _matrix(candidates)
        levels = [n for n in LEVELS if n < vectors.shape[1]]
        bounds = [(_segments(asked, n), _segments(vectors, n)) for n in levels]
        for i, (query_id, query) in enumerate(zip(query_ids.tolist(), asked, strict=True)):
            left = np.flatnonzero(ids != query_id)
            if levels and len(left) > 8 * k:
                # The best of some promising candidates: no worse one needs a look.
                coarse = bounds[0][1] @ bounds[0][0][i]
                first = left[np.argpartition(coarse[left], -8 * k)[-8 * k :]]
                least = np.partition(vectors[first] @ query, -k)[-k]
                slack = 1e-9 * (abs(least) + float(np.abs(query).sum()) + 1) + 0.5  # scores are whole numbers
                left = left[coarse[left] >= least - slack]
                for own, others in bounds[1:]:
                    left = left[others[left] @ own[i] >= least - slack]
            scores = vectors[left] @ query
            order = np.lexsort((ids[left], -scores))[:k]
            found += zip([query_id] * len(order), ids[left][order].tolist(), scores[order].astype(np.int64).tolist(), strict=True)
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks()
    return rows.column("vec_id").to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
