"""Mixing sources to target weights, exactly and without a random generator.

Every source's documents are dealt to permuted blocks by a hash. A source gives
as many of its blocks as its target asks for, over again when the target exceeds
the source. A splitting tree then halves the drawn blocks level by level: which
half a block goes to is a draw without replacement, so each source's quota in a
shard follows the multivariate hypergeometric distribution and all quotas add up
exactly. Only the small table of blocks is ranked; documents look their block up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.llm.storage import broadcast_if_small, saved

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)

#: The most a source is repeated.
REPEATS = 3

#: Blocks of a source; a target is met to within the smallest of them.
BLOCKS = 512

#: Orders in which the blocks of a source are tried, and more of them for fewer blocks, where one order
#: may come much nearer to the target than another.
ORDERS, MOST_ORDERS = 32, 512

#: About the words of an output shard; the splitting tree has as many levels as that takes.
SHARD_WORDS = 2_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source(name: Column) -> Column:
    """A key that is never null; null sorts last."""
    return F.coalesce(F.concat(F.lit("0"), name.cast("string")), F.lit("1"))


def _block(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("block")), F.lit(BLOCKS))


def source_targets(blocks: DataFrame) -> DataFrame:
    """(source, source_size, target) from ``blocks`` (source, size).

    The sources share the size of all by weight. None may exceed REPEATS times
    its own size; what it can't take is shared by the others by weight. Sources
    in the order of that limit per weight fill up one after the other, which
    gives the final level in one pass."""
    everything = Window.partitionBy(F.lit(0))
    sources = blocks.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    number = F.row_number().over(everything.orderBy("source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    limit = REPEATS * F.col("source_size")
    ordered = everything.orderBy(limit / F.col("weight"), "source")
    left = ordered.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(left), F.lit(0.0)))
             / F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
    sources = sources.withColumn("weight", weight).withColumn("level", level)
    final = F.min(F.when(limit / F.col("weight") >= F.col("level"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return sources.select("source", F.col("source_size").cast("long").alias("source_size"),
                          F.coalesce(F.least(limit, final * F.col("weight")), limit).alias("target"))


def drawn_blocks(blocks: DataFrame) -> DataFrame:
    """(source, block, source_size, target, shards) for every block of ``blocks``
    (source, block, size); ``shards`` names the shard of each time it is drawn."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    rest = F.col("target") - whole * F.col("source_size")

    def filled(number: Column) -> Column:
        """The rest of a target filled with blocks in a random order, passing over those that lead further from it."""
        ordered = F.sort_array(F.transform("blocks", lambda b: F.struct(
            F.xxhash64(b["block"], number).alias("at"), b["block"].alias("block"), b["size"].alias("size"))))
        return F.aggregate(
            ordered, F.struct(F.col("rest"), F.array().cast("array<long>").alias("taken")),
            lambda state, b: F.when(b["size"] > 2 * state["rest"], state).otherwise(F.struct(
                (state["rest"] - b["size"]).alias("rest"), F.concat(state["taken"], F.array(b["block"])).alias("taken"))),
            # the first order that leaves less than a hundredth of the target will do
            lambda state: F.struct(F.greatest(F.abs(state["rest"]), F.col("target") / 100).alias("gap"), number.alias("number"), state["taken"].alias("taken")))

    sized = blocks.join(source_targets(blocks), "source")
    once_more = sized.groupBy("source").agg(
        F.collect_list(F.struct("block", "size")).alias("blocks"), F.first(rest).alias("rest"), F.first("target").alias("target"))
    orders = F.least(F.lit(ORDERS * BLOCKS) / F.size("blocks"), F.lit(MOST_ORDERS)).cast("int")
    once_more = once_more.select("source", F.array_min(F.transform(F.sequence(F.lit(1), orders), filled))["taken"].alias("once_more"))
    drawn = saved(sized.join(once_more, "source").withColumn(
        "draws", whole + F.array_contains("once_more", F.col("block")).cast("int")).drop("once_more"))

    levels = math.ceil(math.log2(max(1, (blocks.agg(F.sum("size")).first()[0] or 0) / SHARD_WORDS)))
    leaves = drawn.where("draws > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("draw"),
                                             F.lit(0).alias("shard"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "draw", F.lit(level)), "source", "block", "draw"))
        right = (rank * 2 > F.count("*").over(node) + F.col("shard") % 2).cast("int")
        leaves = leaves.withColumn("shard", F.col("shard") * 2 + right)
    leaves = leaves.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return drawn.join(leaves, ["source", "block"], "left").select(
        "source", "block", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))


def mixing_plan(documents: DataFrame) -> DataFrame:
    """The drawn blocks of ``documents`` (doc_id, text, source), saved."""
    cells = documents.groupBy(_source(F.col("source")).alias("source"), _block(F.col("doc_id")).alias("block")).agg(
        F.sum(word_count(F.col("text"))).alias("size"))
    return saved(drawn_blocks(saved(cells)))


def mixed(documents: DataFrame) -> DataFrame:
    """The mix: ``documents`` as often as they are drawn, shard by shard, in random order.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; all its columns are
    returned and no others. Sources weigh 5, 2, 1, repeating, in the order of
    their names, null last. A null text counts no words; documents without words
    follow their block. Reruns give the same rows.
    """
    plan = mixing_plan(documents).select("source", "block", "shards").where("size(shards) > 0")
    rows = documents.select(F.struct("*").alias("document"), _source(F.col("source")).alias("source"),
                            _block(F.col("doc_id")).alias("block"))
    drawn = rows.join(broadcast_if_small(plan), ["source", "block"]).select("document", F.posexplode("shards").alias("draw", "shard"))
    shards = (plan.agg(F.max(F.array_max("shards"))).first()[0] or 0) + 1
    return (drawn.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64("document.doc_id", "draw"))
            .select(*(F.col("document")[c].alias(c) for c in documents.columns)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    plan = mixing_plan(documents)
    sized = documents.select("doc_id", word_count(F.col("text")).alias("size"), _source(F.col("source")).alias("source"),
                             _block(F.col("doc_id")).alias("block"))
    return sized.join(broadcast_if_small(plan), ["source", "block"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
