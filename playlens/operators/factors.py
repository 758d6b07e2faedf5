"""Implicit-feedback factor models and top-k scoring.

Training is Spark ML's alternating least squares with implicit preferences (Hu,
Koren and Volinsky, ICDM 2008): counts are confidences, each user's or item's
regularisation is scaled by its number of positive rows, and repeated (user,
item) rows stay separate.  Scoring is the dot product in double precision of
the float32 factors, added left to right; ties go to the lower item id.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from playlens.functions.vectors import dot_double
from playlens.sources.tables import fresh_output_dir, saved

# Blocks that users and items are dealt into.  The factors depend on it, so it does not
# follow the cluster; more blocks let more tasks take part in each half-iteration.
DEFAULT_BLOCKS = 32

FACTOR_SCHEMA = "side STRING, id INT, features ARRAY<FLOAT>"


def fit_implicit_als(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    alpha: float = 1.0,
    seed: int = 42,
    blocks: int = DEFAULT_BLOCKS,
    user_col: str = "user_id",
    item_col: str = "artist_id",
    rating_col: str = "rating",
) -> ALSModel:
    """Fit implicit ALS with signs unconstrained and a fixed seed and block count.

    The same seed and block count give the same factors on any cluster.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, implicitPrefs=True,
        nonnegative=False, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
        userCol=user_col, itemCol=item_col, ratingCol=rating_col, coldStartStrategy="drop",
    )
    return als.fit(ratings.select(user_col, item_col, rating_col))


def factor_table(model: ALSModel) -> DataFrame:
    """The model's factors as one table: ``side`` ('user' or 'item'), ``id``, ``features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items).select(
        "side", F.col("id").cast("int").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )


def side_factors(factors: DataFrame, side: str) -> DataFrame:
    """``(id, features)`` of one side of a factor table."""
    return factors.where(F.col("side") == side).select("id", "features")


def top_k_for_user(
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_id: int,
    k: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """The ``k`` items with the highest score for one user, ``pos`` 1 to ``k``.

    The user's vector enters as a scalar subquery (at most one row, since ids
    are unique), so the item table is scanned once and never joined; the top-k
    is taken per task and merged.  No rows when the user has no factors.
    """
    vector = user_factors.where(F.col("id") == F.lit(user_id)).select("features").scalar()
    # The vector is projected as a column first: a subquery may not sit inside
    # the dot product's lambda functions directly.
    scored = item_factors.withColumn("_user_vector", vector).select(
        F.lit(user_id).cast("int").alias(user_col),
        F.col("id").cast("int").alias(item_col),
        dot_double(F.col("_user_vector"), F.col("features")).alias("score"),
    ).where(F.col("score").isNotNull())
    order = [F.desc("score"), F.asc(item_col)]
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))


def _score_block_pairs(k: int, user_col: str, item_col: str):
    """Score (user block, item block) pairs; keep each user's top ``k`` per user block.

    Pairs of one user block that arrive one after another (as they do when the
    item blocks are broadcast) are merged inside the task, so at most ``k``
    rows per user leave it; otherwise ``k`` per user and item block.
    """

    def best_after(best, users, items, ids):
        """``best`` (rows, ids, scores: each user's top ``k`` so far) after meeting one block of items.

        One matrix product finds the few pairs that can enter; only those get the score as the
        single-user scorer adds it up, bit for bit.
        """
        rows, found, scores = best
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        floor = np.full(len(users), -np.inf)
        floor[rows[place == k - 1]] = scores[place == k - 1]
        # More than single precision and the order of additions can change a product.
        lengths = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1).max()
        slack = 2e-7 * (users.shape[1] + 2) * lengths[0] * lengths[1] + 1e-30
        left, right = users.astype(np.float32), np.ascontiguousarray(items.T, np.float32)
        # Small enough for a processor's cache, and used again for every part.
        products, enters = np.empty((128, len(ids)), np.float32), np.empty((128, len(ids)), bool)
        new = []
        for start in range(0, len(users), 128):
            part = slice(start, start + 128)
            near = np.matmul(left[part], right, out=products[:len(left[part])])
            least = floor[part]
            if len(ids) > k and np.isneginf(least).any():
                least = np.maximum(least, np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k] - slack[part])
            # Rounded down, since the comparison is in single precision too.
            least = np.nextafter((least - slack[part]).astype(np.float32), np.float32(-np.inf))
            row, column = np.divmod(np.flatnonzero(np.greater_equal(near, least[:, None], out=enters[:len(near)])), len(ids))
            new.append((row + start, column))
        row, column = (np.concatenate(side) for side in zip(*new))
        if not len(row):
            return best
        exact = users[row, 0] * items[column, 0]
        for f in range(1, users.shape[1]):
            exact += users[row, f] * items[column, f]
        rows, found, scores = (np.concatenate(side) for side in zip(best, (row, ids[column], exact)))
        order = np.lexsort((found, -scores, rows))
        rows = rows[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return rows[kept], found[order][kept], scores[order][kept]

    def score(batches):
        current, user_ids, users, best = None, None, None, None

        def rows():
            return pd.DataFrame({user_col: user_ids[best[0]], item_col: best[1], "score": best[2]})

        for pdf in batches:
            for block, uids, ufeats, iids, ifeats in zip(
                pdf["u_block"], pdf["u_ids"], pdf["u_feats"], pdf["i_ids"], pdf["i_feats"]
            ):
                if block != current:
                    if best is not None:
                        yield rows()
                    current, user_ids = block, np.asarray(uids, np.int32)
                    users = np.asarray(ufeats, np.float64).reshape(len(user_ids), -1)
                    best = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0)
                ids = np.asarray(iids, np.int32)
                best = best_after(best, users, np.asarray(ifeats, np.float64).reshape(len(ids), -1), ids)
        if best is not None:
            yield rows()

    schema = StructType([
        StructField(user_col, IntegerType()), StructField(item_col, IntegerType()),
        StructField("score", DoubleType()),
    ])
    return score, schema


def _collected(blocked: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """One row per ``<prefix>_block`` (and ``keys``): ids and flattened features."""
    rows = F.collect_list(F.struct("id", "features")).alias("_rows")
    return blocked.groupBy(f"{prefix}_block", *keys).agg(rows).select(
        f"{prefix}_block", *keys,
        F.transform("_rows", lambda r: r["id"]).alias(f"{prefix}_ids"),
        F.flatten(F.transform("_rows", lambda r: r["features"])).alias(f"{prefix}_feats"))


def _blocks(factors: DataFrame, n_blocks: int, prefix: str) -> DataFrame:
    """Factors hashed into ``n_blocks`` blocks: (block, ids, flattened features)."""
    return _collected(factors.withColumn(f"{prefix}_block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))), prefix)


# Item factors up to this many rows (about 80 MB at rank 10) are broadcast to
# the user-block tasks; the item side is bounded by the artist catalog.
MAX_BROADCAST_ITEMS = 2_000_000

# Every user first meets the longest item vectors, at least this many.
LONGEST_ITEMS = 4096

def _length() -> Column:
    return F.sqrt(dot_double(F.col("features"), F.col("features")))


def _level(length: Column) -> Column:
    """Which of the levels of length, eight to each doubling; null for zero vectors."""
    return F.when(length > 0, F.floor(8 * F.log2(length) + 0.5).cast("int"))


def _best_in_blocks(users: DataFrame, items: DataFrame, n_users: int, k: int, block_size: int,
                    first: int, broadcast: bool, user_col: str, item_col: str) -> DataFrame:
    """Top ``k`` of ``users(id, features, upto)`` among the blocks of ``items`` from ``first`` to before ``upto``."""
    # At least one user block per core when there are enough users, so the
    # scoring spreads over the cluster even for a small user table.
    cores = users.sparkSession.sparkContext.defaultParallelism
    u_blocks = max(1, math.ceil(n_users / block_size), min(cores, math.ceil(n_users / 64)))
    # An explicit partition count: adaptive execution would otherwise merge
    # the (few-byte) user blocks into one task although the work is large.
    blocks = (
        _collected(users.withColumn("u_block", F.pmod(F.xxhash64("id"), F.lit(u_blocks))), "u", "upto")
        .repartition(u_blocks, "u_block", "upto")
        .withColumn("i_block", F.explode(F.sequence(F.lit(first), F.col("upto") - 1)))
    )
    items = _collected(items, "i")
    score, schema = _score_block_pairs(k, user_col, item_col)
    return (
        blocks.join(F.broadcast(items) if broadcast else items, "i_block")
        .select(F.struct("u_block", "upto").cast("string").alias("u_block"), "u_ids", "u_feats", "i_ids", "i_feats")
        .mapInPandas(score, schema)
    )


def top_k_for_all_users(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 5,
    block_size: int = 2048,
    user_col: str = "user_id",
    item_col: str = "item_id",
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
    longest_items: int = LONGEST_ITEMS,
) -> DataFrame:
    """Every user's ``k`` best items, ``pos`` 1 to ``k``, ties to the lower item id.

    A score is at most the product of both vectors' lengths.  So every user first meets
    the longest item vectors, at least ``longest_items``, and then only those still long
    enough to reach the user's ``k``-th score so far.  Most items of a fitted model are
    short and can't reach any; the result is that of scoring every pair.

    Users and items are dealt into blocks of about ``block_size``, items by length (ids and
    features collected side by side, the features flattened into one array so
    they reach NumPy as one buffer; every vector must have the same rank).
    A pair of blocks is scored as one matrix in a vectorised task that keeps only each
    user's top ``k``; no row-level pairs are formed.  Item blocks that hold at most
    ``max_broadcast_items`` items together are broadcast, others joined by their number.
    A final window per user keeps the overall top ``k``.
    """
    # One row per level that occurs: a few dozen, whatever the number of items.
    counts = dict(item_factors.groupBy(_level(_length())).count().collect())
    zeros = counts.pop(None, 0)
    lowest, highest = min(counts, default=0) - 1, max(counts, default=0)
    # From the longest items to those of length zero, also for levels that don't occur.
    held = [counts.get(level, 0) for level in range(highest, lowest, -1)] + [zeros]
    blocks = [math.ceil(n / block_size) for n in held]
    ends = list(accumulate(blocks))
    n_blocks = max(1, ends[-1])
    n_longest, n_first = next(((n, end) for n, end in zip(accumulate(held), ends) if n >= max(k, longest_items)),
                              (sum(held), n_blocks))

    def of_level(values: list[int], level: Column) -> Column:
        return F.get(F.lit(values), highest - F.greatest(level, F.lit(lowest)))

    level = _level(_length())
    items = item_factors.select("id", "features", (
        of_level(ends, level) - 1 - F.pmod(F.xxhash64("id"), of_level(blocks, level))).cast("int").alias("i_block"))

    everyone = user_factors.select("id", "features", F.lit(n_first).alias("upto"))
    best = _best_in_blocks(everyone, items.where(F.col("i_block") < n_first), user_factors.count(), k, block_size, 0,
                           n_longest <= max_broadcast_items, user_col, item_col)
    if n_first < n_blocks:
        best = saved(best, fresh_output_dir(user_factors.sparkSession, "best-of-longest"))
        kth = best.groupBy(F.col(user_col).alias("id")).agg(
            F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("kth"))
        # The shortest vector that can reach the k-th score, less an allowance for rounding.
        reach = _level(F.try_divide("kth", _length()) * (1 - 1e-9))
        needed = F.when(F.col("kth") > 0, F.coalesce(of_level(ends, reach), F.lit(0))).otherwise(n_blocks)
        # In steps of doubled size, so that users with like needs share blocks.
        steps = F.ceil(F.log2(F.col("needed") / n_first))
        unsettled = user_factors.join(kth, "id").withColumn("needed", needed).where(F.col("needed") > n_first).select(
            "id", "features", F.least(F.lit(n_blocks), n_first * F.pow(F.lit(2), steps)).cast("int").alias("upto"))
        n_unsettled, furthest = unsettled.agg(F.count("*"), F.max("upto")).first()
        if n_unsettled:
            rest = items.where((F.col("i_block") >= n_first) & (F.col("i_block") < furthest))
            n_rest = rest.count()
            best = best.union(_best_in_blocks(unsettled, rest, n_unsettled, k, block_size, n_first,
                                              n_rest <= max_broadcast_items, user_col, item_col))
    rank = Window.partitionBy(user_col).orderBy(F.desc("score"), F.asc(item_col))
    return (
        best.withColumn("pos", F.row_number().over(rank).cast("long"))
        .where(F.col("pos") <= k)
    )


# Scores this close (against 1 plus their size) are equal but for the order of their sums.
ROUNDING = 1e-12


def _better_by_pair(users: np.ndarray, items: np.ndarray, n_pairs: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each pair, how many of ``items`` score higher for its user than ``own``, the pair's score.

    ``n_pairs`` of each user lie side by side.  A score is at most the product of both
    vectors' lengths, so items too short to reach a pair's score, or to fall below a
    negative one, are counted without being scored.
    """
    width, together = 8192, 32  # items and users scored at a time, small enough for a processor's cache
    least = own + ROUNDING * (1 + np.abs(own))
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths)
    lengths, columns = lengths[order], np.ascontiguousarray(items[order].T)
    row = np.repeat(np.arange(len(users)), n_pairs)
    with np.errstate(divide="ignore"):  # no item is long enough for a user of length zero
        shortest = np.abs(least) * (1 - 1e-9) / np.linalg.norm(users, axis=1)[row]
    # How many steps of ``width`` items, longest first, hold all items that are long enough.
    steps = -(-np.searchsorted(-lengths, -shortest, side="right") // width)
    better = np.where(least < 0, np.maximum(len(items) - steps * width, 0), 0)

    by_user = np.lexsort((-steps, row))
    least, steps, begins = least[by_user], steps[by_user], np.cumsum(n_pairs) - n_pairs
    found = np.zeros(len(own), np.int64)
    for step in range(steps.max()):
        open_pairs = np.add.reduceat(steps > step, begins)
        unsettled = np.flatnonzero(open_pairs)
        for start in range(0, len(unsettled), together):
            some = unsettled[start: start + together]
            for user, scores in zip(some, users[some] @ columns[:, step * width: (step + 1) * width]):
                pairs = slice(begins[user], begins[user] + open_pairs[user])
                if open_pairs[user] > 8:  # sorting once is then faster than comparing for every pair
                    scores.sort()
                    found[pairs] += len(scores) - np.searchsorted(scores, least[pairs], side="right")
                else:
                    found[pairs] += [np.count_nonzero(scores > score) for score in least[pairs]]
    better[by_user] += found
    return better


def _count_better(batches):
    """Per held-out item of each user in a block pair, how many items of the block score higher."""
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            better = _better_by_pair(
                np.asarray(row.u_feats, np.float64).reshape(len(row.n_pairs), -1),
                np.asarray(row.i_feats, np.float64).reshape(len(row.i_ids), -1),
                np.asarray(row.n_pairs, np.int64), np.asarray(row.scores, np.float64))
            yield pd.DataFrame({"pair": np.asarray(row.pairs), "better": better})


def count_better_items(
    user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame, block_size: int = 1024,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS, item_block_size: int = 65_536,
) -> DataFrame:
    """``(pair, better)``: for each row of ``pairs(pair, user_id, artist_id)``, how many artists score higher.

    Each pair is ranked against every item with factors, for its user.  ``pair`` names
    the row (BIGINT, unique); pairs whose user or artist has no factors get no row.
    Users are dealt into blocks together with their pairs' own scores, and every block of
    users meets every block of items; only counts leave the tasks.  Blocks of items are
    larger, since each of them gets a copy of every block of users.
    """
    own = (
        pairs.join(user_factors.select(F.col("id").alias("user_id"), "features"), "user_id")
        .join(item_factors.select(F.col("id").alias("artist_id"), F.col("features").alias("of_item")), "artist_id")
        .groupBy("user_id").agg(
            F.any_value("features").alias("features"),
            F.collect_list(F.struct("pair", dot_double(F.col("features"), F.col("of_item")).alias("score"))).alias("own"))
    )
    n_items = item_factors.count()
    u_blocks = max(1, math.ceil(user_factors.count() / block_size))
    i_blocks = max(1, math.ceil(n_items / item_block_size))
    users = (
        own.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(u_blocks)).alias("u_block"))
        .agg(F.collect_list(F.struct("features", "own")).alias("users"))
        .repartition(u_blocks, "u_block")
        .select(F.flatten("users.features").alias("u_feats"),
                F.transform("users", lambda u: F.size(u["own"])).alias("n_pairs"),
                F.flatten("users.own").alias("own"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(i_blocks - 1).cast("long"))).alias("i_block"))
    )
    items = _blocks(item_factors, i_blocks, "i")
    if n_items <= max_broadcast_items:
        items = F.broadcast(items)
    return (
        users.join(items, "i_block")
        .select("u_feats", "n_pairs", F.col("own.pair").alias("pairs"), F.col("own.score").alias("scores"),
                "i_ids", "i_feats")
        .mapInPandas(_count_better, "pair BIGINT, better BIGINT")
        .groupBy("pair").agg(F.sum("better").alias("better"))
    )


def similar_items(item_factors: DataFrame, k: int = 5, item_col: str = "item_id") -> DataFrame:
    """For every item, the ``k`` others whose factors have the largest cosine.

    Columns: ``item_col``, ``similar_<item_col>``, ``similarity`` and ``pos`` from 1;
    ties go to the lower similar id.  Items whose factors are all zero have no
    direction: they get no rows and appear in no list.
    """
    similar_col = f"similar_{item_col}"
    norm = F.sqrt(dot_double(F.col("features"), F.col("features")))
    directions = (
        item_factors.withColumn("norm", norm).where("norm > 0")
        .select("id", F.transform("features", lambda v: F.try_divide(v.cast("double"), F.col("norm"))).alias("features"))
    )
    # One more than asked for, since an item is usually the most similar to itself.
    nearest = top_k_for_all_users(directions, directions, k + 1, user_col=item_col, item_col=similar_col)
    rank = Window.partitionBy(item_col).orderBy("pos")
    return (
        nearest.where(F.col(item_col) != F.col(similar_col))
        .withColumn("pos", F.row_number().over(rank).cast("long")).where(F.col("pos") <= k)
        .select(item_col, similar_col, F.col("score").alias("similarity"), "pos")
    )


def top_k_unplayed_for_user(
    user_factors: DataFrame,
    item_factors: DataFrame,
    played_items: DataFrame,
    user_id: int,
    k: int = 5,
    user_col: str = "user_id",
    item_col: str = "item_id",
) -> DataFrame:
    """As :func:`top_k_for_user`, leaving out the ids in ``played_items`` (column ``id``)."""
    unplayed = item_factors.join(played_items.select("id").distinct(), "id", "left_anti")
    return top_k_for_user(user_factors, unplayed, user_id, k, user_col, item_col)


def fold_in_users(ratings: DataFrame, items: DataFrame, rank: int, reg_param: float, alpha: float) -> DataFrame:
    """``(id, features)`` for every user of ``ratings(user_id, artist_id, rating)``, with ``items`` fixed.

    Solves the user half of one implicit ALS iteration: each user's normal equations
    are plain sums, combined before the shuffle, so a user with very many rows is no
    bottleneck.  Rows of items without factors are left out, and so are users who have
    no others; a user without a positive rating gets zeros.
    """
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    every = items.agg(*[F.coalesce(F.sum(y[i] * y[j]), F.lit(0.0)) for i, j in upper]).first()
    weight, liked = F.lit(alpha) * F.abs("rating"), F.col("rating") > 0
    sums = (
        ratings.join(items.withColumnRenamed("id", "artist_id"), "artist_id").groupBy("user_id").agg(
            F.array(*[F.sum(weight * y[i] * y[j]) for i, j in upper]).alias("products"),
            F.array(*[F.sum(F.when(liked, (1 + weight) * v).otherwise(0.0)) for v in y]).alias("target"),
            F.count_if(liked).alias("n_liked"))
    )
    rows, columns = np.array(upper).T
    shared = np.array(every, float)

    def solve(batches):
        for batch in batches:
            matrix = np.zeros((len(batch), rank, rank))
            matrix[:, rows, columns] = matrix[:, columns, rows] = shared + np.stack(batch["products"])
            # Nothing liked means a target of zero: any regular matrix gives zeros.
            liked = batch["n_liked"].to_numpy()
            matrix += np.where(liked > 0, reg_param * liked, 1.0)[:, None, None] * np.eye(rank)
            solved = np.linalg.solve(matrix, np.stack(batch["target"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"id": batch["user_id"], "features": list(solved.astype(np.float32))})

    return sums.mapInPandas(solve, "id INT, features ARRAY<FLOAT>")
