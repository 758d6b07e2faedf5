"""Mix documents of several sources to target weights, by pivotal dependent rounding.

Every source gets a target number of words.  Its documents are then worth
``target / source size`` copies each, usually no whole number.  The whole part is
taken as it is; the fractions are rounded in pairs: two documents pool their
fractions, and chance decides which one carries the sum on, or is taken once when
the sum reaches one.  So the number of copies of a source hardly varies, while every
document keeps its expected share.

Pairing runs as a reduction tree: documents of similar size meet in blocks of about
``BLOCK``, each block ends with one undecided document, and those meet again one
level up, until one is left per source.  A source's largest documents are rounded first; the
words by which they miss their share are spread over the smaller ones, which are rounded
next, so the source still comes near its target.  Only built-in functions are used, and chance
comes from hashes of the documents' ids, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.storage import free_name, stored
from playlens.operators.sizing import broadcast_if_small

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCK = 64
# Documents with more than these shares of their source's words are rounded before smaller ones.
LARGE = (0.05, 0.005)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """``(source, place, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn, repeating, and
    share the sum of all sizes by weight.  A target stops at ``most_copies`` times
    its source's size, and the others share the excess by weight, until none is above.

    Windows here run over one row per source, after summing.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # In the order in which sources reach their limits as the share per weight rises.
    by_limit = Window.orderBy("limit_per_weight", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_source))
        .withColumn("weight", weight)
        .withColumn("most", most_copies * F.col("source_size").cast("double"))
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("per_weight",
                    (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        .withColumn("share", F.first(F.when(F.col("per_weight") <= F.col("limit_per_weight"), F.col("per_weight")),
                                     ignorenulls=True)
                    .over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "place", "source_size",
                F.least("most", F.coalesce(F.col("share") * F.col("weight"), F.col("most"))).alias("target"))
    )


def _chance(level: int, seed: int, *columns: str) -> Column:
    """A number in [0, 1) that follows from the columns' values."""
    return F.pmod(F.xxhash64(*columns, F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)


def _duel(held: Column, new: Column) -> Column:
    """Pool the fractions of the undecided document and the next one."""
    both = held["fraction"] + new["fraction"]
    reached = both >= 1
    # Whether the document that was undecided so far stays so.
    stays = F.when(reached, new["chance"] >= (1 - new["fraction"]) / (2 - both)).otherwise(
        new["chance"] * both < held["fraction"])
    winner = F.when(stays, new["at"]).otherwise(held["at"])
    return F.struct(
        F.when(stays, held["at"]).otherwise(new["at"]).alias("at"),
        F.when(reached, both - 1).otherwise(both).alias("fraction"),
        F.when(reached, F.array_append(held["taken"], winner)).otherwise(held["taken"]).alias("taken"),
    )


def _one_level(units: DataFrame, level: int, seed: int) -> DataFrame:
    """Decide all documents but one per block; ``picked`` stays null for that one."""
    band = F.floor(4 * F.log2(F.col("size") + 1)).cast("int") if level == 0 else F.lit(0)
    units = units.withColumn("band", band)
    counts = units.groupBy("place", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (
        units.join(broadcast_if_small(counts), ["place", "band"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed), F.lit(-1 - level)), F.col("blocks")))
        .groupBy("place", "band", "block")
        .agg(F.array_sort(F.collect_list(F.struct(
            "size", _chance(level, seed, "doc_id", "size").alias("chance"), "doc_id", "fraction"))).alias("all"))
    )
    numbered = F.transform("all", lambda x, i: F.struct(
        i.alias("at"), x["fraction"].alias("fraction"), x["chance"].alias("chance")))
    nobody = F.struct(F.lit(-1).alias("at"), F.lit(0.0).alias("fraction"),
                      F.array().cast("array<int>").alias("taken"))
    return (
        blocks.withColumn("end", F.aggregate(numbered, nobody, _duel))
        .select("place", "end", F.posexplode("all").alias("at", "unit"))
        .select(
            "place", "unit.doc_id", "unit.size",
            F.when(F.col("at") == F.col("end.at"), F.col("end.fraction")).alias("fraction"),
            F.when(F.col("at") != F.col("end.at"), F.array_contains("end.taken", F.col("at"))).alias("picked"))
    )


def round_fractions(units: DataFrame, seed: int = 0) -> DataFrame:
    """``(place, doc_id, size, picked)``: every unit's ``fraction`` rounded to taken or not.

    ``units(place, doc_id, size, fraction)`` has fractions from 0 up to below 1.
    Within each ``place``, the number picked is the sum of fractions, rounded up or
    down.  Equal rows are rounded one by one.
    """
    level, levels = 0, []
    while True:
        levels.append(stored(_one_level(units, level, seed), "mixing-level"))
        units = levels[-1].where("picked IS NULL").drop("picked")
        if units.groupBy("place").count().where("count > 1").isEmpty():
            break
        level += 1
    decided = units.withColumn("picked", _chance(-1, seed, "place") < F.col("fraction")).drop("fraction")
    for rows in reversed(levels):
        upper = decided.select(F.col("place").alias("p"), F.col("doc_id").alias("d"), F.col("size").alias("s"),
                               F.col("picked").alias("later"))
        still_open = rows.where("picked IS NULL")
        same = ((still_open["place"] == upper["p"]) & still_open["doc_id"].eqNullSafe(upper["d"])
                & (still_open["size"] == upper["s"]))
        decided = rows.where("picked IS NOT NULL").drop("fraction").union(
            still_open.join(upper, same).select("place", "doc_id", "size", "later"))
    return decided


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not read.
    ``size`` is the number of words (0 for null texts), ``copies`` how often the mix
    takes the document and ``taken`` the words this makes.  A null source is a
    source of its own.  In a source without any words nothing is taken.  Repeated
    rows are rounded one by one.  An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "mixing-targets")
    wanted = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(float(most_copies))),
                        F.lit(0.0))
    sources = broadcast_if_small(targets.select(
        F.col("source").alias("s"), "place", "source_size", "target", wanted.alias("wanted")))
    units = sizes.join(sources, F.col("source").eqNullSafe(F.col("s"))).select(
        "place", "doc_id", "size", "source_size", "target", "wanted")
    rounded = []
    for share in LARGE:
        is_large = F.col("size") > share * F.col("source_size")
        rounded.append(stored(_rounded_copies(units.where(is_large), seed), "mixing-large"))
        # Spread over the others, as far as their copies can go.
        missed = rounded[-1].groupBy("place").agg(
            F.sum(F.col("size") * (F.col("wanted") - F.col("copies"))).alias("missed"))
        left = units.where(~is_large)
        room = left.groupBy("place").agg(F.sum("size").alias("room")).where("room > 0")
        moved = F.col("wanted") + F.coalesce(F.col("missed") / F.col("room"), F.lit(0.0))
        units = (left.join(broadcast_if_small(missed.join(room, "place")), "place", "left")
                 .withColumn("wanted", F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), moved)))
                 .select(units.columns))
    return reduce(DataFrame.union, [*rounded, _rounded_copies(units, seed)]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _rounded_copies(units: DataFrame, seed: int) -> DataFrame:
    """``units`` with ``copies``: each place's equal ``wanted`` copies a document, rounded up or down."""
    whole = F.floor("wanted")
    places = broadcast_if_small(units.select("place", "source_size", "target", "wanted").distinct())
    return (
        round_fractions(units.select("place", "doc_id", "size", (F.col("wanted") - whole).alias("fraction")), seed)
        .join(places, "place")
        .select("place", "doc_id", "size", "source_size", "target", "wanted",
                (whole + F.col("picked").cast("long")).alias("copies"))
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, with all their columns.

    ``doc_id`` should be unique: rows that share one are all taken as often as the
    most taken of them.
    """
    times, key = free_name(docs, "copies"), free_name(docs, "mixed_id")
    copies = (mix_sources(docs, weights, most_copies, seed).where("copies > 0")
              .groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(times)))
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies[key]))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
