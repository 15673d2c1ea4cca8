"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. A document is taken as often, on average, as
its source's target asks: the whole copies are certain, and the rest is an
inclusion probability. Documents are ranked by their random odds over their
inclusion odds, and each source takes them in that order until its target is
reached, so its size is fixed though the choice is random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.tables import small, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: A document is taken at most so often.
MOST_COPIES = 3
#: The rank is cut into so many steps; only the step a target falls in is sorted document by document.
STEPS = 4_096


def count_words(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.regexp_replace(F.col(text), r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(spaced, r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source of (source, source_size): its target, in words.

    Sources in order of their names, null last, weigh ``weights``, repeating, and share
    the sum of all sizes by weight. No target exceeds ``most`` times its source's
    size; the excess is shared by weight among the others. The table has one
    row per source, so it is ordered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
    level = most * F.col("source_size") / F.col("weight")
    filled = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum(most * F.col("source_size")).over(filled) + F.col("level") * (
        F.sum("weight").over(whole) - F.sum("weight").over(filled)
    )
    capped = weighed.withColumn("level", level).withColumn("capped", full <= F.sum("source_size").over(whole))
    left = F.sum("source_size").over(whole) - F.sum(F.when(F.col("capped"), most * F.col("source_size")).otherwise(0)).over(whole)
    share = left / F.sum(F.when(~F.col("capped"), F.col("weight"))).over(whole)
    target = F.when(F.col("capped"), most * F.col("source_size")).otherwise(share * F.col("weight"))
    return capped.select("source", "source_size", target.cast("double").alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0, carry: bool = False) -> DataFrame:
    """Per document: doc_id, size, source_size, target, copies and taken.

    ``docs`` has doc_id, text and source. ``size`` is the document's number of words, ``source_size``
    its source's, ``target`` what its source should give to the mix; ``copies`` is how often the
    document is in the mix and ``taken`` the words this makes. A null source is a
    source of its own. Texts without words have size 0 and may be taken any number
    of times without effect. The choice depends on doc_id and seed only, so reruns agree; rows with
    the same doc_id are chosen one by one, in an order given by their size. Other columns are ignored,
    but with ``carry`` the whole row of ``docs`` comes along as the struct ``row``.
    """
    carried = [F.struct(*docs.columns).alias("row")] if carry else []
    sized = stored(docs.select("doc_id", "source", count_words("text").alias("size"), *carried), "sizes")
    shares = small(stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets"))
    joined = sized.withColumnRenamed("source", "own").join(shares, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    inclusion = F.col("rate") - F.col("whole")
    ratio = F.col("random") / (1 - F.col("random")) * (1 - inclusion) / inclusion
    ranked = (
        joined.withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("random", random)
        .withColumn("rank", F.when(inclusion > 0, ratio / (1 + ratio)).otherwise(1.0))
        .withColumn("step", F.floor(F.col("rank") * STEPS))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    # Words before each step of a source, from one row per source and step.
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words")
    steps = steps.withColumn("before", before).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    last = small(stored(steps.select(F.col("source").alias("at"), F.col("step").alias("last"), "before"), "steps"))
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("at")), "left")
    within = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = placed.where("step = last").withColumn("upto", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
    extra = F.when(F.col("upto") <= F.col("rest"), 1).otherwise(0)
    rest = placed.where("last is null or step <> last").withColumn("extra", F.when(F.col("step") < F.col("last"), 1).otherwise(0))
    chosen = edge.withColumn("extra", extra).drop("upto").unionByName(rest)
    copies = (F.col("whole") + F.col("extra")).cast("int")
    return chosen.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *(["row"] if carry else [])
    )
