"""Artist alias maps: last line wins, one-hop resolution, conflicts and chains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def alias_last_wins(pairs: DataFrame) -> DataFrame:
    """One ``(alias_id, canonical_id)`` per alias: the target on its last line.

    Lines are ordered by ``file_name`` then ``line_no``; later lines replace
    earlier ones whether the target goes up or down.  Self maps are kept; chains
    and cycles are not followed.  ``max_by`` aggregates partially before the
    shuffle, so an alias repeated on many lines costs one row per task.
    """
    return pairs.groupBy("alias_id").agg(
        F.max_by("canonical_id", F.struct("file_name", "line_no")).alias("canonical_id")
    )


def resolve_artist_ids(
    plays: DataFrame,
    alias_map: DataFrame,
    column: str = "artist_id",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep_raw: str | None = None,
) -> DataFrame:
    """Replace ``column`` by its canonical id when it is an alias key; one lookup only.

    With 12 -> 11 and 11 -> 10, 12 becomes 11.  The row count is unchanged
    because the map is unique on ``alias_id``.  The map is broadcast when its
    counted size allows, so the (possibly skewed) play table is never shuffled
    for the lookup.  ``keep_raw`` names a column that keeps the unresolved id.
    """
    if keep_raw:
        plays = plays.withColumn(keep_raw, F.col(column))
    lookup = broadcast_if_small(
        alias_map.select(F.col("alias_id").alias("_alias_id"),
                         F.col("canonical_id").alias("_canonical_id")),
        max_broadcast_rows,
    )
    joined = plays.join(lookup, plays[column] == lookup["_alias_id"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical_id"), F.col(column))).drop(
        "_alias_id", "_canonical_id"
    )


def ratings_from_plays(plays: DataFrame, alias_map: DataFrame, **kwargs) -> DataFrame:
    """Training ratings: one per play, artist resolved one hop, count as ``rating``.

    Rows sharing user and artist are not merged; that would change the model.
    """
    resolved = resolve_artist_ids(plays, alias_map, **kwargs)
    return resolved.select(
        "file_name", "line_no", "user_id", "artist_id",
        F.col("play_count").alias("rating"),
    )


def alias_conflicts(pairs: DataFrame) -> DataFrame:
    """Aliases whose valid lines name at least two different targets.

    ``n_lines`` counts the alias's lines, ``n_targets`` its distinct targets and
    ``final_canonical_id`` is the target that :func:`alias_last_wins` keeps.
    """
    return (
        pairs.groupBy("alias_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("canonical_id").alias("n_targets"),
            F.max_by("canonical_id", F.struct("file_name", "line_no")).alias("final_canonical_id"),
        )
        .where(F.col("n_targets") >= 2)
    )


# Pointer-doubling rounds between checkpoints of the chain table.
CHAIN_CHECKPOINT_ROUNDS = 3


def alias_chain_closure(alias_map: DataFrame) -> DataFrame:
    """Follow every alias chain to its end, by pointer doubling.

    For each alias: ``resolved_id`` is the first id reached that is not an alias
    key and ``hops`` the number of replacements; if the chain runs into a loop,
    ``is_cycle`` is true, ``resolved_id`` is the smallest id on the loop and
    ``hops`` is NULL (a self map is a loop of one).

    Aliases whose target is not an alias are done in one hop.  The rest, with
    their targets, form a usually small table; each round joins it with itself,
    so after ``r`` rounds a node's pointer has jumped ``2^r`` steps and
    ``ceil(log2(n))`` rounds settle every chain of its ``n`` nodes.  Ids that
    are not keys point at themselves and take no step.  The loop stops early
    once no chain is still moving, and the
    table is checkpointed (to the session's checkpoint folder) every few rounds
    so the plan stays a few joins deep.
    """
    # The map feeds several branches below; materialise it once.
    keys = alias_map.select(
        F.col("alias_id").alias("node"), F.col("canonical_id").alias("nxt")
    ).checkpoint()
    key_ids = keys.select(F.col("node").alias("_key"))
    # Aliases whose target is not an alias resolve in one hop; only aliases that
    # point at aliases, and those targets, need the doubling below.
    flagged = keys.join(key_ids, F.col("nxt") == F.col("_key"), "left").select(
        "node", "nxt", F.col("_key").isNotNull().alias("_chained")
    )
    direct = flagged.where(~F.col("_chained")).select(
        F.col("node").cast("int").alias("alias_id"), F.col("nxt").cast("int").alias("resolved_id"),
        F.lit(1).alias("hops"), F.lit(False).alias("is_cycle"),
    )
    chained = flagged.where("_chained")
    relevant = chained.select("node").unionByName(chained.select(F.col("nxt").alias("node"))).distinct()
    keys = keys.join(relevant, "node", "left_semi")
    ends = (
        keys.select(F.col("nxt").alias("node"))
        .join(key_ids.withColumnRenamed("_key", "node"), "node", "left_anti")
        .distinct()
    )
    # Per node: nxt is the node 2^r steps on, steps the key-steps taken on the
    # way, low the smallest id passed before reaching nxt.
    state = keys.select(
        "node", "nxt", F.lit(1).cast("long").alias("steps"),
        F.col("node").alias("low"), F.lit(True).alias("is_key"),
    ).unionByName(
        ends.select("node", F.col("node").alias("nxt"), F.lit(0).cast("long").alias("steps"),
                    F.col("node").alias("low"), F.lit(False).alias("is_key"))
    ).checkpoint()
    n_nodes = state.count()
    rounds = max(1, math.ceil(math.log2(max(n_nodes, 2))))
    for r in range(rounds):
        if r % CHAIN_CHECKPOINT_ROUNDS == 0:
            moving = state.where(F.col("is_key") & (F.col("steps") == F.lit(2 ** r)))
            if moving.limit(1).count() == 0:
                break
        ahead = state.select(
            F.col("node").alias("_n"), F.col("nxt").alias("_nxt"),
            F.col("steps").alias("_steps"), F.col("low").alias("_low"),
        )
        state = state.join(ahead, state["nxt"] == ahead["_n"]).select(
            "node",
            F.col("_nxt").alias("nxt"),
            (F.col("steps") + F.col("_steps")).alias("steps"),
            F.least("low", "_low").alias("low"),
            "is_key",
        )
        if (r + 1) % CHAIN_CHECKPOINT_ROUNDS == 0:
            state = state.checkpoint()
    # A pointer that still sits on a key after 2^rounds >= n steps is on a
    # loop; the loop's smallest id is the smallest id that node passes over a
    # full lap, which its own ``low`` already covers.
    loop_low = state.select(
        F.col("node").alias("_k"), F.col("low").alias("_loop_low"),
        F.col("is_key").alias("_on_key"),
    )
    resolved = (
        state.where("is_key").join(loop_low, F.col("nxt") == F.col("_k"))
        .join(chained.select("node"), "node", "left_semi")
    )
    followed = resolved.select(
        F.col("node").cast("int").alias("alias_id"),
        F.when(F.col("_on_key"), F.col("_loop_low")).otherwise(F.col("nxt"))
        .cast("int").alias("resolved_id"),
        F.when(F.col("_on_key"), F.lit(None)).otherwise(F.col("steps")).cast("int").alias("hops"),
        F.col("_on_key").alias("is_cycle"),
    )
    return direct.unionByName(followed)


def alias_effect_summary(resolved: DataFrame, raw_column: str = "raw_artist_id") -> DataFrame:
    """Rows remapped and distinct artists before and after resolution, in one row.

    ``resolved`` holds the resolved ``artist_id`` and the raw id in
    ``raw_column``; a self map does not count as remapped.  Plays are first
    reduced to one row per (raw, resolved) pair, so the distinct counts run
    over artists, not over plays.
    """
    pairs = resolved.groupBy(raw_column, "artist_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_plays"),
        F.coalesce(F.sum(F.when(F.col(raw_column) != F.col("artist_id"), F.col("_n"))), F.lit(0))
        .cast("long").alias("n_remapped"),
        F.count_distinct(raw_column).alias("n_artists_raw"),
        F.count_distinct("artist_id").alias("n_artists_resolved"),
    )
