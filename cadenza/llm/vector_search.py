"""Nearest neighbours by inner product over hierarchical small-world graphs.

Vectors are dealt into shards of bounded size.  Each shard has a graph of
layers: all vectors on the bottom, ever fewer above.  A vector's neighbours on
a layer are near ones that lie in different directions, held in one flat array.
A search walks from the top layer down, keeping the best candidates found so
far; many queries walk in step, so each step is a few array operations.  Every
query searches every shard and the shards' best results are merged.

For the largest inner product rather than the smallest angle, vectors get one
more component that gives all of a shard the same length; queries get 0 there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import stored

#: Distinct vectors of a shard, on average.
SHARD = 8192
#: Queries that search a shard together, at most, on average.
QUERY_BLOCK = 2048
#: Neighbours that a vector chooses on a layer; as many places are for those that chose it.
DEGREE = 24
#: Near vectors among which it chooses.
CHOICE = 72
#: One vector in so many also stands on the next layer.
THINNING = 16
#: Vectors or queries that one array operation covers.
BLOCK = 256
#: Candidates that each query expands in one step.
WIDTH = 4
INDEX = "dims int, shard int, vectors binary, starts binary, ids binary, layers array<binary>, links array<binary>"


def _layer_links(vectors: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer: (n, 2 * DEGREE) positions, -1 where empty."""
    n = len(vectors)
    choice, degree = min(CHOICE, n - 1), min(DEGREE, n - 1)
    links = np.full((n, 2 * DEGREE), -1, np.int32)
    if n < 2:
        return links
    for a in range(0, n, BLOCK):
        own = vectors[a : a + BLOCK]
        near = own @ vectors.T
        near[np.arange(len(own)), np.arange(a, a + len(own))] = -np.inf
        ids = np.argpartition(-near, choice - 1, axis=1)[:, :choice]
        sims = np.take_along_axis(near, ids, axis=1)
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        among = vectors[ids]
        among = among @ among.transpose(0, 2, 1)
        # A near vector is passed over while one already chosen is nearer to it than its owner is.
        rank, closest = np.zeros(ids.shape), np.full(ids.shape, -np.inf)
        for k in range(choice):
            apart = closest[:, k] < sims[:, k]
            rank[:, k] = np.where(apart, k, choice + k)
            closest = np.where(apart[:, None], np.maximum(closest, among[:, k]), closest)
        best = np.argsort(rank, axis=1)[:, :degree]
        links[a : a + BLOCK, :degree] = np.take_along_axis(ids, best, axis=1)
    chosen = links[:, :degree]
    to, back = chosen.ravel(), np.repeat(np.arange(n, dtype=np.int32), degree)
    sims = np.einsum("ij,ij->i", vectors[to], vectors[back])
    order = np.lexsort((-sims, to))
    to, back = to[order], back[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    fits = place < DEGREE
    links[to[fits], DEGREE + place[fits]] = back[fits]
    return links


def build_graph(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Members of each layer, bottom first, and their neighbours as positions in the layer."""
    layers, links = [np.arange(len(vectors), dtype=np.int32)], []
    while True:
        links.append(_layer_links(vectors[layers[-1]]))
        if len(layers[-1]) <= THINNING:
            return layers, links
        layers.append(layers[-1][::THINNING])


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray, keep: int) -> np.ndarray:
    """The best ``keep`` positions each query finds on a layer from its entries, best first, -1 where none."""
    count, n = len(queries), len(vectors)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, n + 1), bool)  # the last column stands for position -1
    seen[:, -1] = True
    seen[rows, entries] = True
    found = entries
    sims = np.where(found < 0, -np.inf, np.einsum("qkd,qd->qk", vectors[found], queries))
    open_ = found >= 0
    while open_.any():
        next_ = np.argsort(np.where(open_, -sims, np.inf), axis=1)[:, :WIDTH]
        usable = np.take_along_axis(open_, next_, axis=1)
        centre = np.where(usable, np.take_along_axis(found, next_, axis=1), -1)
        np.put_along_axis(open_, next_, False, axis=1)
        fresh = np.where(centre[:, :, None] < 0, -1, links[centre]).reshape(count, -1)
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh = np.where(seen[rows, fresh], -1, fresh)
        seen[rows, fresh] = True
        q, k = np.nonzero(fresh >= 0)
        gained = np.full(fresh.shape, -np.inf, np.float32)
        gained[q, k] = np.einsum("ij,ij->i", vectors[fresh[q, k]], queries[q])
        found, sims = np.concatenate([found, fresh], axis=1), np.concatenate([sims, gained], axis=1)
        open_ = np.concatenate([open_, fresh >= 0], axis=1)
        if found.shape[1] > keep:
            best = np.argpartition(-sims, keep - 1, axis=1)[:, :keep]
            found, sims, open_ = (np.take_along_axis(x, best, axis=1) for x in (found, sims, open_))
    return np.take_along_axis(found, np.argsort(-sims, axis=1), axis=1)


def search_graph(queries: np.ndarray, vectors: np.ndarray, layers: list, links: list, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best vectors found for each query, -1 where there are fewer."""
    out = np.full((len(queries), keep), -1, np.int64)
    for a in range(0, len(queries), BLOCK):
        part = queries[a : a + BLOCK]
        entries = np.zeros((len(part), 1), np.int64)
        for level in range(len(layers) - 1, -1, -1):
            found = _walk(part, vectors[layers[level]], links[level], entries, keep if level == 0 else THINNING)
            if level:  # a member's place one layer down is THINNING times its place here
                entries = np.where(found < 0, -1, found.astype(np.int64) * THINNING)
        out[a : a + BLOCK, : found.shape[1]] = found
    return out


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _extended(vectors: np.ndarray) -> np.ndarray:
    """One more component, so that all have the length of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, squares.max() - squares))]).astype(np.float32)


def vector_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, the ids that hold them, and the graph's flat arrays.

    ``vectors`` has (vec_id, vector).  Of a vector that many rows share only the
    ``k + 1`` smallest ids can be among a query's ``k`` nearest.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.withColumn("_n", F.row_number().over(same))
        .where(F.col("_n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("dims", F.size("vector"))
    )
    distinct = stored(distinct, "distinct-vectors")
    shards = distinct.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    dealt = distinct.join(shards, "dims").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(rows["vector"].to_list()).astype(np.float64)
        order = np.lexsort(data.T)
        ids = [rows["ids"].iloc[i] for i in order]
        layers, links = build_graph(_extended(data[order]))
        starts = np.cumsum([0, *map(len, ids)])
        flat = [data[order], starts.astype(np.int64), np.concatenate(ids).astype(np.int64)]
        arrays = [*(a.tobytes() for a in flat), [a.tobytes() for a in layers], [a.tobytes() for a in links]]
        return pd.DataFrame([[len(data[0]), rows["shard"].iloc[0], *arrays]], columns=["dims", "shard", "vectors", "starts", "ids", "layers", "links"])

    return dealt.groupBy("dims", "shard").applyInPandas(build, INDEX)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, effort: int = 128) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no
    candidate.  Ranks start at 1, ties go to the smaller ``vec_id``, and a query
    with fewer than ``k`` candidates gets all that are found.  The score is the
    inner product of the original vectors in double precision.  Vectors that are
    null, all zero or hold null or non-finite components take no part, nor do
    rows without an id; vectors meet only those of their own length.
    ``effort`` is the number of candidates a search keeps: more find more.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")]
    fit = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    index = stored(vector_index(vectors.where(fit).select(*columns), k), "vector-index")
    asked = stored(queries.where(fit).select(*columns).withColumn("dims", F.size("vector")), "vector-queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = index.groupBy("dims").agg(F.max("shard").alias("last"))
    numbered = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = index.withColumn("block", numbered)
    right = (
        asked.join(shards, "dims")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), "last")))
    )
    keep = max(effort, 2 * k)

    def search(shard: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        s = shard.iloc[0]
        data = np.frombuffer(s["vectors"]).reshape(-1, s["dims"])
        starts, ids = np.frombuffer(s["starts"], np.int64), np.frombuffer(s["ids"], np.int64)
        layers = [np.frombuffer(a, np.int32) for a in s["layers"]]
        links = [np.frombuffer(a, np.int32).reshape(-1, 2 * DEGREE) for a in s["links"]]
        asked = np.stack(rows["vector"].to_list())
        wide = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
        found = search_graph(wide, _extended(data), layers, links, keep)
        out = []
        for query, vector, near in zip(rows["vec_id"], asked, found):
            near = near[near >= 0]
            scores = data[near] @ vector
            counts = starts[near + 1] - starts[near]
            owners = np.concatenate([ids[starts[i] : starts[i + 1]] for i in near]) if len(near) else ids[:0]
            scores = np.repeat(scores, counts)
            other = owners != query
            owners, scores = owners[other], scores[other]
            best = np.lexsort((owners, -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": owners[best], "score": scores[best]}))
        return pd.concat(out)

    keys = ["dims", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
