"""Mixes the sources of a corpus to target weights by dependent rounding.

Every document of a source should be taken equally often, which is rarely a whole number of
times. Pivotal rounding settles the fractions: two documents exchange words at random until
one of them is taken or left as a whole, and the other goes on to the next pair. The sum
of words never changes, so a source misses its target by less than one document. The pairs
form a tree: groups of documents settle all but one, and those that are left form groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.tables import ROW, numbered, table, union, with_row_numbers
from airlens.session import stored

#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
#: Times that a document is taken at most.
MOST = 3
#: Documents in one group of the tree, on average.
GROUP = 400
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` in words. A source's share of all words follows its
    weight, up to ``MOST`` times its size; what lies above goes to the others by weight. One
    task orders the sources, a row for each."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources reach their limit in the order of size by weight.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - MOST * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum(
        "weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = sources.withColumn("place", place).withColumn("weight", weight).withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= MOST * F.col("source_size"), F.struct("place_by_size", "level"))).over(everything)
    return (levelled.withColumn("place_by_size", F.row_number().over(order)).withColumn("fits", fits["level"])
            .select("source", "source_size", F.least(F.col("fits") * F.col("weight"), MOST * F.col("source_size")).cast("double").alias("target")))


def _settle(state: Column, unit: Column) -> Column:
    """Two documents exchange words until one is whole; it joins the settled ones."""
    words = lambda x: x["share"] * x["size"]
    room = lambda x: (1 - x["share"]) * x["size"]
    rest = state["rest"]
    gain, loss = F.least(room(rest), words(unit)), F.least(words(rest), room(unit))
    up = unit["draw"] * (gain + loss) < loss
    # The one that is settled, and whether it is taken.
    rest_settled = F.when(up, gain == room(rest)).otherwise(loss == words(rest))
    moved = F.when(up, gain).otherwise(-loss)
    changed = lambda x, by: x.withField("share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), x["share"] + by / x["size"])))
    done = F.struct(F.when(rest_settled, rest[ROW]).otherwise(unit[ROW]).alias(ROW), *(F.when(rest_settled, rest[x]).otherwise(unit[x]).alias(x) for x in ("size", "draw")),
                    (up == rest_settled).alias("more"))
    return F.struct(F.when(rest_settled, changed(unit, -moved)).otherwise(changed(rest, moved)).alias("rest"),
                    F.concat(state["settled"], F.array(done)).alias("settled"))


def _draw(*salt: int | str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "size", "copy", *(F.lit(x) for x in salt)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settled(units: DataFrame, groups: Column, seed: int, level: int) -> DataFrame:
    """``(source, done)``: of every group, the settled documents and the one that is left."""
    unit = F.struct((-F.col("size")).alias("order"), _draw(seed, level, "draw").alias("draw"), "doc_id", "copy", "size", "share", ROW)
    grouped = (units.withColumn("group", F.floor(_draw(seed, level, "group") * groups))
               .groupBy("source", "group").agg(F.array_sort(F.collect_list(unit)).alias("units")))
    nothing = F.array().cast(f"array<struct<{ROW}:long,size:long,draw:double,more:boolean>>")
    step = F.aggregate(F.slice("units", 2, F.greatest(F.size("units") - 1, F.lit(1))),
                       F.struct(F.col("units")[0].alias("rest"), nothing.alias("settled")), _settle)
    return stored(grouped.select("source", step.alias("done")), "rounded")


def _balance(state: Column, unit: Column) -> Column:
    """Words that the last document took too many or too few are made up for by others."""
    gives = F.when(unit["more"], unit["size"]).otherwise(-unit["size"])
    turn = (gives * state["over"] > 0) & (unit["size"] < 2 * F.abs(state["over"]))
    return F.struct(F.when(turn, state["over"] - gives).otherwise(state["over"]).alias("over"),
                    F.concat(state["all"], F.array(F.struct(unit[ROW].alias(ROW), (unit["more"] != turn).alias("more")))).alias("all"))


def rounded(units: DataFrame, seed: int) -> DataFrame:
    """``(row, more)``: whether a document with a fractional share is taken once more.

    Some documents of each source, about ``GROUP``, wait for the last group, where they make
    up for what a large one can't settle."""
    counts = units.groupBy("source").agg(F.count("*").alias("units"))
    counted = lambda x, n: x.join(n, x["source"].eqNullSafe(n["source"])).drop(n["source"])
    waits = _draw(seed, "waits") * F.col("units") < GROUP
    units = stored(counted(units, counts).withColumn("waits", waits).drop("units"), "units")
    waiting, units = units.where("waits").drop("waits"), units.where("not waits").drop("waits")
    settled, level = [], 0
    while (counts := units.groupBy("source").agg(F.count("*").alias("units"))).where(F.col("units") > GROUP).take(1):
        done = _settled(counted(units, counts), F.ceil(F.col("units") / GROUP), seed, level)
        settled.append(done.select(F.explode("done.settled").alias("x")).select(f"x.{ROW}", "x.more"))
        units = done.select("source", *(f"done.rest.{x}" for x in ("doc_id", "copy", "size", "share", ROW)))
        level += 1
    done = _settled(units.unionByName(waiting), F.lit(1), seed, level).select("done.*")
    last = F.col("rest.draw") < F.col("rest.share")
    nothing = F.array(F.struct(F.col(f"rest.{ROW}").alias(ROW), last.alias("more")))
    large_first = F.array_sort("settled", lambda a, b: F.when(a["size"] != b["size"], F.signum(b["size"] - a["size"]))
                               .otherwise(F.signum(a["draw"] - b["draw"])).cast("int"))
    over = (last.cast("int") - F.col("rest.share")) * F.col("rest.size")
    balanced = F.aggregate(large_first, F.struct(over.alias("over"), nothing.alias("all")), _balance)
    return union([*settled, done.select(F.explode(balanced["all"]).alias("x")).select("x.*")])


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` and the row's number, for every
    row of ``docs (doc_id, text, source, ...)``: how often the mix takes it, and how many
    words that makes.

    Sizes count words; a null text has none, and is not taken. A null source is a source,
    the last. The same rows and seed give the same mix, in whatever order they come:
    repeated rows are told apart by a count, and it doesn't matter which is which."""
    repeated = Window.partitionBy("doc_id", "source", "size").orderBy(ROW)
    docs = docs if ROW in docs.columns else with_row_numbers(docs)
    sizes = docs.select(
        ROW, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(stored(sizes, "sizes").withColumn("copy", F.row_number().over(repeated)), "sizes")
    targets = source_targets(sizes)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = stored(sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                    .withColumn("whole", F.floor(share)).withColumn("share", share - F.floor(share)), "shares")
    more = rounded(shares.where("share > 0 and size > 0").select("source", "doc_id", "copy", "size", "share", ROW), seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(F.col("more").cast("int"), F.lit(0))).otherwise(0)
    return (shares.join(more, ROW, "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", ROW))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    rows = numbered(docs)
    copies = mixed(rows, seed).where("copies > 0").select(ROW, "copies")
    repeated = rows.join(copies, ROW).withColumn(ROW, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words a mix of all sources takes."""
    return mixed(table(spark, data_dir, "documents")).drop("copies", ROW)
