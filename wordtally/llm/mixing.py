"""Mixing sources to target weights by pivotal dependent rounding.

Every document should be taken target / source size times, which is rarely a whole number.
Pivotal rounding settles the fractions in pairs: words move from one document of the pair to
the other, in a random direction that keeps both expectations, until one of them is taken a
whole number of times; the other goes on to meet the next document. The words taken per source
never change on the way. Small groups are settled side by side, and what is left of each group
meets the leftovers of its neighbours, level by level, until one document per source remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wordtally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: The empty place between white space and the word after it.
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: Weights given to the sources in turn.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
SOURCE = ["source", "source_size", "target"]
#: Documents that meet in one group.
GROUP = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words to take of each source: shares by weight, none above ``most`` times its size.

    ``sizes`` has source and size. The sources, by code point with null last, take the weights in
    turn. What a full source can't take is shared among the others by weight; the sources are full
    in order of size per weight, so one pass over that order finds the same shares.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(W.partitionBy())
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("weight", F.element_at(table, (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("room", most * F.col("source_size") / F.col("weight"))
        .withColumn("full_before", F.coalesce(
            F.sum(most * F.col("source_size")).over(by_room.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (total - F.col("full_before")) / F.col("weight_left"))
        # From the first source with room to spare on, all get the same share per weight.
        .withColumn("level", -F.min(F.when(
            F.col("level") < F.col("room"), F.struct("room", (-F.col("level")).alias("less")))).over(W.partitionBy())["less"])
        .withColumn("target", F.least(
            (most * F.col("source_size")).cast("double"),
            F.coalesce(F.col("level") * F.col("weight"), (most * F.col("source_size")).cast("double"))))
        .select("source", "source_size", "target", "documents")
    )


def _settle(items: Column) -> Column:
    """Settle a sorted array of (chance, size, fraction, ...) in pairs.

    Returns struct(done, left): each entry of done is an item with fraction 0 or 1, and left is
    the one whose fraction is still open.
    """

    def meet(state: Column, b: Column) -> Column:
        a = state["left"]
        # Words that can move from a to b, and from b to a, before either fraction is whole.
        to_b = F.least(a["fraction"] * a["size"], (1 - b["fraction"]) * b["size"])
        to_a = F.least((1 - a["fraction"]) * a["size"], b["fraction"] * b["size"])
        give = b["chance"] * (to_a + to_b) < to_a
        a_whole = F.when(give, a["fraction"] * a["size"] <= (1 - b["fraction"]) * b["size"]).otherwise(
            (1 - a["fraction"]) * a["size"] <= b["fraction"] * b["size"])
        moved = F.when(give, -to_b).otherwise(to_a)
        inside = lambda c: F.greatest(F.lit(0.0), F.least(F.lit(1.0), c))
        a_end = F.when(a_whole, F.when(give, 0.0).otherwise(1.0)).otherwise(inside(a["fraction"] + moved / F.greatest(a["size"], F.lit(1))))
        b_end = F.when(a_whole, inside(b["fraction"] - moved / F.greatest(b["size"], F.lit(1)))).otherwise(F.when(give, 1.0).otherwise(0.0))
        a, b = a.withField("fraction", a_end), b.withField("fraction", b_end)
        return F.struct(
            F.concat(state["done"], F.array(F.when(a_whole, a).otherwise(b))).alias("done"),
            F.when(a_whole, b).otherwise(a).alias("left"),
        )

    start = F.struct(F.slice(items, 1, 0).alias("done"), F.element_at(items, 1).alias("left"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, meet)


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    The mix is as large as all documents together; sources share it by weight (`source_targets`).
    Returns one row per document: doc_id, source, size (words), source_size, target (words to take
    of its source), taken, copies (whole takes) and cut (words of one more, partial take). Only
    one document per source has a cut, which makes the source's words meet its target to within
    one word. Null and empty texts have size 0 and are taken 0 times; a null source is a source;
    repeated rows are documents of their own; other columns are ignored. Chances come from hashes
    of doc_id, size and seed, so a rerun takes the same words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = documents.select("doc_id", "source", size.alias("size")).checkpoint()
    sources = source_targets(docs, weights, most).checkpoint()
    groups = F.ceil(F.col("documents") / GROUP)
    chance = lambda *parts: F.shiftrightunsigned(F.xxhash64("doc_id", "size", *map(F.lit, parts)), 11) / F.lit(2.0**53)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    open_rows = docs.join(
        sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select(
        *SOURCE, F.floor(rate).alias("whole"), F.floor(chance(seed, 1) * groups).cast("long").alias("group"),
        F.struct(chance(seed, 2).alias("chance"), "size", (rate - F.floor(rate)).alias("fraction"), "doc_id").alias("item"),
    )
    left = (sources.agg(F.max(groups)).first()[0] or 1) * GROUP
    settled = []
    while left > 1:
        left = -(-left // GROUP)
        met = (
            open_rows.groupBy(*SOURCE, "whole", "group")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .withColumn("met", _settle(F.col("items")))
            .select(*SOURCE, "whole", "group", "met.done", "met.left")
            .checkpoint()
        )
        settled.append(met.select(*SOURCE, "whole", F.explode("done").alias("item")))
        open_rows = met.select(
            *SOURCE, "whole", F.floor(F.col("group") / GROUP).alias("group"), F.col("left").alias("item"))
    settled.append(open_rows.select(*SOURCE, "whole", "item"))
    size, fraction = F.col("item.size"), F.col("item.fraction")
    # A fraction within a word of a whole copy is one.
    words = F.round(fraction * size).cast("long")
    return reduce(DataFrame.unionByName, settled).select(
        "item.doc_id", "source", "item.size", "source_size", "target",
        (F.col("whole") * size + words).alias("taken"),
        (F.col("whole") + (words == size).cast("long")).alias("copies"),
        F.when(words < size, words).otherwise(0).alias("cut"),
    )


def mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a row per copy, and the first words of a partial one.

    Rows keep the columns of ``documents``. Repeated doc_ids are told apart by their size.
    """
    same = W.partitionBy("doc_id")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    plan = mix.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"), F.col("cut").alias("_cut"), F.row_number().over(same.orderBy("size", "copies", "cut")).alias("_n"))
    words = F.split(F.ltrim("text"), WORD_START)
    return (
        documents.where(size > 0)
        .withColumn("_nth", F.row_number().over(same.orderBy(size)))
        .join(plan, (F.col("doc_id") == F.col("_id")) & (F.col("_nth") == F.col("_n")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies") + (F.col("_cut") > 0).cast("int"))))
        .withColumn("text", F.when(F.col("_copy") <= F.col("_copies"), F.col("text")).otherwise(
            F.array_join(F.slice(words, F.lit(1), F.col("_cut").cast("int")), "")))
        .select(documents.columns)
    )


def mixed_document_words(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of all sources takes of every row of the documents table."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "cut"
    )
