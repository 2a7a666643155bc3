"""Exact top-k search by inner product, with block-at-a-time pruning.

Candidates are cut into blocks of neighbouring ids. The largest and smallest weight of every term
in a block bound what any of its members can score. Each query visits the blocks in order of that
bound, scores all members of a block at once from its forward index, and stops at the first block
whose bound is below the query's kth best score so far.

Queries and candidates meet in cells of bounded size, and each cell returns at most k rows per
query, so no task sees all of either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.llm.tables import stored

#: Members of a block, and the candidates and queries that meet in one cell.
BLOCK = 512
CANDIDATES = 8192
QUERIES = 4096


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Stack vectors; the shorter ones lack their last terms."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def best_in_cell(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates (id, weights) of every query, by score and then smaller id."""
    candidates = candidates.sort_values("id")
    ids = candidates["id"].to_numpy()
    width = max((len(v) for side in (candidates, queries) for v in side["weights"]), default=0)
    forward = _matrix(candidates["weights"], width)
    wanted = _matrix(queries["weights"], width)
    cuts = range(0, len(ids), BLOCK)
    highest = np.array([forward[c : c + BLOCK].max(axis=0) for c in cuts]).reshape(-1, width)
    lowest = np.array([forward[c : c + BLOCK].min(axis=0) for c in cuts]).reshape(-1, width)
    bounds = np.maximum(wanted, 0) @ highest.T + np.minimum(wanted, 0) @ lowest.T

    found = []
    for query, weights, bound in zip(queries["id"], wanted, bounds):
        best_ids, best = ids[:0], np.zeros(0, dtype=np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            other = ids[at] != query
            best_ids = np.concatenate((best_ids, ids[at][other]))
            best = np.concatenate((best, (forward[at] @ weights)[other]))
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        found.append(pd.DataFrame({"query_id": query, "id": best_ids, "score": best}))
    columns = pd.DataFrame({"query_id": ids[:0], "id": ids[:0], "score": ids[:0]})
    return pd.concat(found) if found else columns


def quantised(vector: Column, scale: int) -> Column:
    """Whole-number weights ``floor(scale * x)``; null if the vector is, or holds, null or a
    number that is not finite."""
    usable = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    ``vectors`` has ``id`` (long) and ``weights`` (array of whole numbers), whose sums of products
    must fit 64 bits. All rows are candidates, but not for queries of the same id; those with
    ``is_query`` are queries too. Rows with a null in either column take no part. Of queries that
    repeat an id one counts, while candidates that repeat an id all do. Returns (query_id, rank
    from 1, id, score), with ties going to the smaller id.
    """
    usable = stored(vectors.where("id is not null and weights is not null"), "topk_vectors")
    queries = usable.where(is_query).dropDuplicates(["id"])
    cells = -(-usable.count() // CANDIDATES) or 1
    groups = -(-queries.count() // QUERIES) or 1

    def placed(seed: int, places: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(places)).cast("int")

    def everywhere(places: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(places - 1)))

    left = usable.select(
        "id", "weights", placed(0, cells).alias("cell"), everywhere(groups).alias("group")
    )
    right = queries.select(
        "id", "weights", everywhere(cells).alias("cell"), placed(1, groups).alias("group")
    )

    def best(candidates: pd.DataFrame, of_group: pd.DataFrame) -> pd.DataFrame:
        return best_in_cell(candidates, of_group, k)

    in_cells = (
        left.groupBy("cell", "group")
        .cogroup(right.groupBy("cell", "group"))
        .applyInPandas(best, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = in_cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
