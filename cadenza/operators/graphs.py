"""Graph operators: items that share groups, connected components, PageRank.

Shared groups.  Items are spread over blocks, and every two blocks meet in one
task, which counts there how many groups their items share.  So only the
memberships travel, once for each block; the pairs, which grow with the square
of a group's size, never leave the task unless they share enough groups.

Components and PageRank iterate DataFrame joins and aggregations; lineage is
cut with tables or reliable checkpoints in the cluster's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir, forget, stored

#: Items of a block, on average; small tables have smaller blocks, so that all cores have work.
BLOCK = 1 << 15
#: Items whose counts with a whole block are held at a time.
STRIP = 256
#: Common memberships counted at a time, about.
PIECE = 1 << 22
#: Groups with at least this share of a block are multiplied as a matrix, the largest first, up to so many.
DENSE_SHARE, DENSE_GROUPS = 1 / 16, 512
#: Graphs of up to so many nodes send their ranks to all executors (16 bytes a node); larger ones shuffle the edges.
BROADCAST_NODES = 4_000_000
CHECKPOINT_EVERY = 10


def cooccurrence(pairs: DataFrame, group: str, item: str, min_count: int) -> DataFrame:
    """(item_a, item_b, n): items sharing at least ``min_count`` groups, a < b.

    ``pairs`` holds (group, item) memberships; repeats and nulls are ignored.
    """
    return _meet(pairs, group, item, min_count, chains=False)


def cooccurrence_links(pairs: DataFrame, group: str, item: str, min_count: int) -> DataFrame:
    """As many rows of ``cooccurrence`` as connect the same items.

    Of the pairs that meet in one task, only those that join two components
    are kept, so their number grows with the items and not with their square.
    """
    return _meet(pairs, group, item, min_count, chains=True)


def _meet(pairs: DataFrame, group: str, item: str, min_count: int, chains: bool) -> DataFrame:
    links = pairs.select(F.col(group).alias("g"), F.col(item).alias("item")).dropna().distinct()
    links = stored(links, "memberships")
    # Stored, since a second evaluation could number the groups otherwise. Those of one member share nothing.
    groups = links.groupBy("g").agg(F.count("*").alias("size")).where("size > 1")
    groups = stored(groups.select("g", F.monotonically_increasing_id().alias("id")), "group-numbers")
    items = links.join(groups, "g").groupBy("item").agg(F.collect_list("id").alias("groups"))
    items = stored(items.where(F.size("groups") >= min_count), "item-groups")

    cores = pairs.sparkSession.sparkContext.defaultParallelism
    blocks = max(ceil(items.count() / BLOCK), ceil(sqrt(4 * cores)))
    meeting = items.select(
        "item",
        "groups",
        F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    ).select("item", "groups", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    # Few bytes make much work, so their size must not decide on the number of tasks.
    met = meeting.repartition(2 * blocks * blocks, "x", "y").groupBy("x", "y")
    kind = links.schema["item"].dataType.simpleString()
    return met.applyInArrow(_shared_groups(min_count, chains), f"item_a {kind}, item_b {kind}, n long")


def _shared_groups(min_count: int, chains: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that counts the groups shared by the items of two blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In the order of the ids, a pair's smaller item has the smaller position.
        table = pa.Table.from_batches(batches).sort_by("item").combine_chunks()
        items = table["item"].combine_chunks()
        lists = table["groups"].combine_chunks()
        own, x, y = (table[name].to_numpy() for name in ("own", "x", "y"))
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        numbers, groups = np.unique(pc.list_flatten(lists).to_numpy(), return_inverse=True)
        member = np.repeat(np.arange(len(items)), lengths)
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        if not len(left) or not len(right):
            return

        column = np.full(len(items), -1)
        column[right] = np.arange(len(right))
        inside = np.flatnonzero(column[member] >= 0)
        inside = inside[np.argsort(groups[inside], kind="stable")]
        columns = column[member[inside]]  # by group
        sizes = np.bincount(groups[inside], minlength=len(numbers))
        starts = np.cumsum(sizes) - sizes

        large = np.argsort(-sizes, kind="stable")[:DENSE_GROUPS]
        large = large[sizes[large] >= max(1, DENSE_SHARE * len(right))]
        place = np.full(len(numbers), -1)
        place[large] = np.arange(len(large))
        dense = np.zeros((len(large), len(right)), np.float32)
        for at, g in enumerate(large):
            dense[at, columns[starts[g] : starts[g] + sizes[g]]] = 1

        ends = np.cumsum(lengths)
        component = np.arange(len(items))
        for begin in range(0, len(left), STRIP):
            strip = left[begin : begin + STRIP]
            held = np.concatenate([groups[ends[i] - lengths[i] : ends[i]] for i in strip])
            row = np.repeat(np.arange(len(strip)), lengths[strip])
            is_large = place[held] >= 0
            having = np.zeros((len(strip), len(large)), np.float32)
            having[row[is_large], place[held[is_large]]] = 1
            common = (having @ dense).astype(np.int64).ravel()
            row, held = row[~is_large], held[~is_large]
            piece = np.cumsum(sizes[held]) // PIECE
            for cut in np.split(np.arange(len(held)), np.flatnonzero(np.diff(piece)) + 1):
                n = sizes[held[cut]]
                into = np.repeat(starts[held[cut]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                common += np.bincount(np.repeat(row[cut] * len(right), n) + columns[into], minlength=len(common))
            rows, found = np.divmod(np.flatnonzero(common >= min_count), len(right))
            n = common[rows * len(right) + found]
            a, b = strip[rows], right[found]
            new = a < b if x[0] == y[0] else np.ones(len(a), bool)
            if chains:
                new &= _joining(a, b, component)
            a, b, n = a[new], b[new], n[new]
            yield pa.RecordBatch.from_arrays(
                [items.take(pa.array(np.minimum(a, b))), items.take(pa.array(np.maximum(a, b))), pa.array(n)],
                ["item_a", "item_b", "n"],
            )

    return count


def _joining(a: np.ndarray, b: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Which of the pairs, sorted by ``a``, join two components; ``component`` is brought up to date."""
    joins = np.zeros(len(a), bool)
    bounds = np.flatnonzero(np.diff(a, prepend=-1, append=-1)) if len(a) else []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        own = component[a[begin]]
        others = component[b[begin:end]]
        if (others == own).all():
            continue
        labels, first = np.unique(others, return_index=True)
        joins[begin + first[labels != own]] = True
        component[np.isin(component, labels)] = own
    return joins


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable from each node that has an edge.

    ``edges`` holds undirected (src, dst) pairs of ids.  Every round links each
    node's larger neighbours to its smallest one, then its smaller neighbours
    likewise, until all components are stars around their smallest node.  The
    number of rounds grows with the logarithm of the longest path, and there is
    no cap on it.  Rounds are written to the checkpoint folder; the smallest
    neighbours are a table of their own, so that adaptive execution can split
    the join at a node with very many edges.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return stored(links.groupBy("src").agg(F.min("dst").alias("low")), "smallest-neighbours")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    down = stored(down.where("src != dst").distinct(), "component-edges")
    before = state(down)
    while True:
        both = down.unionByName(down.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = smallest(both)
        larger = both.join(lowest, "src").where("dst > src")
        larger = larger.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        larger = stored(larger, "component-edges")
        low = smallest(larger)
        moved = larger.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src != dst")
        old, down = down, stored(moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct(), "component-edges")
        forget(old, lowest, larger, low)
        after = state(down)
        if after == before:
            break
        before = after
    centres = down.select("dst").distinct()
    return down.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        centres.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 1000) -> DataFrame:
    """(node, rank, degree) on an undirected weighted graph (src, dst, weight).

    Each node passes its rank to its neighbours in proportion to edge weight;
    teleport is uniform and ranks sum to 1.  Iterates until the total absolute
    change is below ``tol``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = stored(edges.select("src", "dst", "weight"), "weighted-edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name"), "weight")
    nodes = ends.groupBy("name").agg(F.sum("weight").alias("w_out"), F.count("*").cast("int").alias("degree"))
    # Stored, since a second evaluation could number the nodes otherwise.
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "name", "w_out", "degree"), "nodes")
    n = max(nodes.count(), 1)
    numbers = nodes.select("name", "node")
    edges = edges.join(numbers.toDF("src", "a"), "src").join(numbers.toDF("dst", "b"), "dst").select("a", "b", "weight")
    edges = stored(edges, "numbered-edges")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).cache()
    for i in range(max_iter):
        flow = ranks.join(nodes, "node").select(F.col("node").alias("a"), (F.col("rank") / F.col("w_out")).alias("flow"))
        if n <= BROADCAST_NODES:
            flow = F.broadcast(flow)
        spread = both.join(flow, "a").groupBy(F.col("b").alias("node")).agg(F.sum(F.col("weight") * F.col("flow")).alias("inflow"))
        new = nodes.join(spread, "node", "left").select(
            "node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        # Cached every round (the change check materialises it); lineage is cut
        # with a reliable checkpoint every CHECKPOINT_EVERY rounds.
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new.cache()
        change = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        ranks.unpersist()
        ranks = new
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds")
    return ranks.join(nodes, "node").select(F.col("name").alias("node"), "rank", "degree")
