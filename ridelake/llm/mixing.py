"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are then taken a
whole number of times, and a Pareto order sample supplies the rest: documents
are ranked by random odds divided by the odds of their inclusion, and taken in
that order until the words run out. Longer documents are more likely to be
taken once more than shorter ones.

The outcome is a small table of thresholds per source and length class, so
applying it to the texts needs no shuffle. The random numbers come from
document ids and a seed: a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sinks.workspace import cut_lineage
from ridelake.sources.tables import read_table

MAX_REPEATS = 3
BINS = 4096
ROUNDS = 4  # after the first, each fills what is left with documents of at most half its size
SEED = 17


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def filled(groups: DataFrame, total: Column, weight: str, cap: str, within: list[str]) -> Column:
    """Shares of ``total`` by ``weight``, none above its ``cap``, the excess shared again by weight.

    The level reached is the largest of those found by capping the groups
    with the smallest caps per weight first.
    """
    order = Window.partitionBy(*within).orderBy(F.col(cap) / F.col(weight), weight, cap)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    capped = F.coalesce(F.sum(cap).over(before), F.lit(0))
    return (total - capped) / F.sum(weight).over(rest)


def with_targets(sizes: DataFrame, total: Column, weight: str, cap: str, within: list[str]) -> DataFrame:
    """``sizes`` with the ``target`` of each row; see ``filled``."""
    everything = Window.partitionBy(*within)
    return (
        sizes.withColumn("level", filled(sizes, total, weight, cap, within))
        .withColumn("target", F.least(F.col(cap).cast("double"), F.max("level").over(everything) * F.col(weight)))
        .drop("level")
    )


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets for ``sizes(source, source_size)``: weights 1, 2, 3, 1, ... by source name, NULL last.

    Together the targets make up all words, but none exceeds ``max_repeats``
    times its source's size.
    """
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = numbered.withColumns(
        {"weight": (F.col("source_no") - 1) % 3 + 1, "most": max_repeats * F.col("source_size")}
    )
    total = F.sum("source_size").over(Window.partitionBy())
    return with_targets(weighed, total, "weight", "most", []).drop("weight", "most")


def cut_points(units: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per source, the ``rank`` below which documents of ``units`` fit into ``room`` words.

    Ranks are binned first, so only the documents of one bin are ever sorted
    together. Returns ``source_no``, ``cut`` and the ``fitted`` words.
    """
    binned = units.withColumn("bin", F.floor(F.col("rank") * BINS))
    upto = F.sum("words").over(Window.partitionBy("source_no").orderBy("bin"))
    bins = binned.groupBy("source_no", "bin").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    crossed = bins.join(rooms, "source_no").where("upto > room AND upto - words <= room")
    order = Window.partitionBy("source_no").orderBy("rank")
    last = binned.join(crossed, ["source_no", "bin"]).withColumn("upto", F.col("upto") - F.col("words") + F.sum("size").over(order))
    cuts = last.groupBy("source_no").agg(
        F.min(F.when(F.col("upto") > F.col("room"), F.col("rank"))).alias("cut"),
        F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))).alias("within"),
        F.first(F.col("room")).alias("room"),
    )
    base = crossed.select("source_no", (F.col("upto") - F.col("words")).alias("base"))
    all_words = bins.groupBy("source_no").agg(F.sum("words").alias("all_words"))
    return rooms.select("source_no").join(all_words, "source_no", "left").join(base, "source_no", "left").join(
        cuts.select("source_no", "cut", "within"), "source_no", "left"
    ).select(
        "source_no",
        F.coalesce("cut", F.lit(2.0)).alias("cut"),
        F.coalesce("within", "base", "all_words", F.lit(0)).alias("fitted"),
    )


def length_class(size: Column) -> Column:
    """The number of binary digits of a size; also how much its documents are wanted."""
    return F.length(F.bin(size))


def random_rank(doc_id: Column, chance: Column, seed: int = SEED) -> Column:
    """Random odds over the odds of ``chance``, brought into 0 to 1 without changing their order."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(2**53))
    odds = u / (1 - u) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def mixing_plan(units: DataFrame, seed: int = SEED, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take the documents of ``units(doc_id, source, size)``.

    One row per source and length class, with the source's size and target,
    the whole number of copies, the chance of one more, and the thresholds
    that ``copies`` applies.
    """
    units = units.withColumn("length_class", length_class(F.col("size")))
    classes = cut_lineage(units.groupBy("source", "length_class").agg(F.sum("size").alias("class_size")))
    sources = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), max_repeats)
    classes = classes.withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    wanted = classes.withColumns(
        {"wanted": F.col("length_class") * F.greatest("class_size", F.lit(1)), "most": max_repeats * F.col("class_size")}
    ).withColumnRenamed("target", "source_target")
    shares = with_targets(wanted, F.col("source_target"), "wanted", "most", ["source_no"])
    expected = F.when(F.col("class_size") > 0, F.round(F.col("target") / F.col("class_size"), 9)).otherwise(0.0)
    plan = cut_lineage(
        shares.select(
            "source", "source_no", "source_size", F.col("source_target").alias("target"), "length_class", "class_size",
            F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("chance"),
        )
    )
    rooms = plan.groupBy("source_no").agg((F.first("target") - F.sum(F.col("whole") * F.col("class_size"))).alias("room"))
    ranked = (
        with_plan(units, plan)
        .withColumn("rank", random_rank(F.col("doc_id"), F.col("chance"), seed))
        .where("rank IS NOT NULL")
        .select("source_no", "size", "rank")
    )
    ranked = cut_lineage(ranked)
    state = rooms.withColumn("cuts", F.expr("CAST(array() AS array<struct<size:double,rank:double>>)"))
    for n in range(ROUNDS):
        state = state.withColumn("most", F.col("room") / 2 if n else F.lit(float("inf")))
        left = ranked.join(state, "source_no").where(F.col("size") <= F.col("most")).where(~taken(F.col("cuts")))
        found = cut_points(left.select("source_no", "size", "rank"), state.select("source_no", "room"))
        cut = F.struct(F.col("most").alias("size"), F.col("cut").alias("rank"))
        state = cut_lineage(
            state.join(found, "source_no").select(
                "source_no", (F.col("room") - F.col("fitted")).alias("room"), F.array_append("cuts", cut).alias("cuts")
            )
        )
    return cut_lineage(plan.join(state.drop("room"), "source_no"))


def taken(cuts: Column) -> Column:
    """Whether the sample holds a document of this ``size`` and ``rank``."""
    return F.exists(cuts, lambda c: (F.col("size") <= c["size"]) & (F.col("rank") < c["rank"]))


def with_plan(units: DataFrame, plan: DataFrame) -> DataFrame:
    """``units`` with the plan's columns for their source and length class."""
    keyed = plan.withColumnsRenamed({"source": "plan_source", "length_class": "plan_class"})
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("length_class") == F.col("plan_class"))
    return units.join(keyed, same).drop("plan_source", "plan_class")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs(doc_id, source, size, ...)`` with the plan's columns and ``copies``, how often each is taken."""
    planned = with_plan(docs.withColumn("length_class", length_class(F.col("size"))), plan)
    ranked = planned.withColumn("rank", random_rank(F.col("doc_id"), F.col("chance"), seed))
    more = F.coalesce(taken(F.col("cuts")), F.lit(False)).cast("long")
    return ranked.withColumn("copies", F.col("whole") + more)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target.

    Documents without words are never taken.
    """
    documents = read_table(spark, tables_dir, "documents")
    units = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return with_copies(units, mixing_plan(units)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
