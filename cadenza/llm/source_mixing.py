"""Mixing sources to target weights by entropy balancing, with built-in functions only.

The mix stays as close to the corpus as its targets allow: among all document
rates that give each source its words, it takes those of least relative entropy
to one copy of every document.  The dual of that problem has one multiplier for
each source, and a document takes the rate ``exp(multiplier * words)``, up to the
cap on repeats.  Newton's iteration on the multipliers, a Spark job over the
counts of document sizes for each step, meets the targets.

So documents of one source are not treated alike: where a source gives more than
it has, its long documents are repeated most, and where it gives less, its short
documents stay and its long ones go first.  That changes the fewest documents.

Rates become whole copies by systematic rounding.  Within a source, documents
stand in order of size, and the running total of rates decides who gets the
extra copy, so neighbours of like size make up for each other.  Places in that
order come from counts of small cells, never from one ordered pass over a source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import unused_name
from cadenza.session import forget, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are spread over so many cells.
CELLS = 4096
#: The iteration ends when each source's words are this close to its target, or after so many steps.
TOLERANCE = 1e-6
STEPS = 100
_CELL = ["_source", "_size", "_cell"]


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """(_source, source, source_size) with each source's ``target``.

    Sources in order of code points, null last, take the ``weights`` in turn and
    share the whole size by them.  No target passes ``max_repeats`` times its
    source's size; what is over goes to the others by weight.  One row a source.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    rising = Window.orderBy("fill", "_source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    # Sources reach their limits in order of limit over weight; the first that does not sets the level for the rest.
    leveled = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("fill", limit / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("first", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "_source", "level"))).over(every))
    )
    target = F.least(limit, F.coalesce(F.col("weight") * F.col("first.level"), limit))
    return leveled.withColumn("target", target).select("_source", "source_size", "target")


def _rate(cap: float) -> Column:
    """Copies of a document of ``_size`` words, not yet whole, by its source's multiplier."""
    full = F.col("target") >= F.lit(cap) * F.col("source_size")
    tilted = F.when(full, F.lit(cap)).otherwise(F.exp(F.col("dual") * F.col("_size")))
    return F.when(F.col("_size") == 0, F.lit(1.0)).otherwise(F.least(tilted, F.lit(cap)))


def balanced(by_size: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with each source's multiplier ``dual``, found from (_source, _size, n).

    Newton steps are taken on the logarithm of a source's words.  Each source keeps
    bounds around its multiplier; a step that would leave them goes to their middle.
    Sums are decimals, so the order of addition changes nothing.
    """
    share = F.ln(F.col("target") / F.nullif("source_size", F.lit(0)))
    # One word per document is the least that a rate can build on.
    duals = stored(targets.select("*", F.lit(0.0).alias("dual"), F.least(share, F.lit(0.0)).alias("low"), F.lit(math.log(cap)).alias("high")), "multipliers")
    words = F.col("n") * F.col("_size") * F.col("rate")
    exact = "decimal(38,6)"
    for _ in range(STEPS):
        rated = by_size.join(duals, "_source").withColumn("rate", _rate(cap))
        sums = rated.groupBy(*targets.columns, "dual", "low", "high").agg(
            F.sum(words.cast(exact)).cast("double").alias("words"),
            F.sum(F.when(F.col("rate") < cap, words * F.col("_size")).cast(exact)).cast("double").alias("slope"),
        )
        off = F.ln(F.col("words") / F.nullif("target", F.lit(0.0)))
        sums = sums.withColumns({"low": F.when(off < 0, F.col("dual")).otherwise(F.col("low")), "high": F.when(off > 0, F.col("dual")).otherwise(F.col("high"))})
        newton = F.col("dual") - off * F.col("words") / F.nullif("slope", F.lit(0.0))
        newton = F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
        met = F.coalesce(F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"), F.lit(True))
        stepped = stored(sums.select(*targets.columns, F.when(met, F.col("dual")).otherwise(newton).alias("dual"), "low", "high", met.alias("met")), "multipliers")
        forget(duals)
        duals = stepped
        if duals.where("NOT met").isEmpty():
            break
    return duals.select(*targets.columns, "dual")


def with_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes the document.

    Sizes are words; a null text has none, and a document without words stays once.  A null source is a source of
    its own.  Repeated rows count each.  Columns of these names are replaced,
    others pass through.  The same rows always give the same copies.
    """
    made = ["size", "source_size", "target", "copies"]
    columns = [f"`{c}`" for c in docs.columns if c.lower() not in made]
    sized = docs.select(
        F.struct(*columns).alias("_doc"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
        F.col("source"),
        F.col("doc_id"),
        word_count(F.col("text")).alias("_size"),
        F.pmod(F.xxhash64(F.col("doc_id")), F.lit(CELLS)).alias("_cell"),
    )
    cells = stored(sized.groupBy(*_CELL, F.col("source").alias("_name")).agg(F.count(F.lit(1)).alias("n")), "size-cells")
    sizes = cells.groupBy("_source", F.col("_name").alias("source")).agg(F.sum(F.col("n") * F.col("_size")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")

    by_size = stored(cells.groupBy("_source", "_size").agg(F.sum("n").alias("n")), "document-sizes")
    cap = float(max_repeats)
    part = F.col("rate") - F.floor("rate")
    above = Window.partitionBy("_source").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each size
    rates = by_size.join(balanced(by_size, targets, cap), "_source").withColumn("rate", _rate(cap))
    rates = rates.withColumn("larger", F.coalesce(F.sum(F.col("n") * part).over(above), F.lit(0.0))).drop("n", "dual")
    earlier = Window.partitionBy("_source", "_size").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        cells.withColumn("place", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(rates, ["_source", "_size"])
        .select(*_CELL, "source_size", "target", "rate", "larger", "place")
    )
    places = stored(places, "cell-places")
    within = F.row_number().over(Window.partitionBy(*_CELL).orderBy(F.xxhash64("doc_id"), "doc_id"))
    place = F.col("place") + F.col("_nth")
    copies = F.floor("rate") + F.floor(F.col("larger") + place * part + 0.5) - F.floor(F.col("larger") + (place - 1) * part + 0.5)
    return (
        sized.withColumn("_nth", within)
        .join(places, _CELL)
        .select("_doc.*", F.col("_size").alias("size"), "source_size", "target", copies.cast("long").alias("copies"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``with_copies`` says."""
    mixed = with_copies(docs, weights, max_repeats).where("copies > 0")
    return mixed.withColumn(unused_name(mixed, "copy"), F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*(f"`{c}`" for c in docs.columns))
