"""Recommender jobs: fit the implicit factor model and serve top-k artists.

The pipeline: valid plays and alias pairs, the last-line-wins alias map, one-hop
resolution into training ratings, implicit ALS (rank 10, 5 iterations, lambda
0.01, alpha 1.0, signs unconstrained, fixed seed), then dot-product scoring.
Already-played artists are included unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.formatting import grouped_integer_or_empty, rating_line
from playlens.operators import factors as factor_ops
from playlens.operators.reach import reached_artists
from playlens.plans.aliases import load_catalog_lines, load_ratings, load_resolved_plays
from playlens.plans.matrix import matrix_summary_job
from playlens.plans.statistics import play_statistics_job
from playlens.sources.catalog import current_names
from playlens.sources.tables import ALIAS_LINES, MATRIX_LINES, PLAY_LINES, fresh_output_dir, read_table
from playlens.sources.text_files import scan_text_files

# The example user of the sample tables, and the user the entry-point report
# asks for by default (absent from the sample tables, so its list is empty).
EXAMPLE_USER_ID = 1000213
REPORT_USER_ID = 2093760

# Model parameters: rank 10, 5 iterations, lambda 0.01, alpha 1.0, a fixed seed.
MODEL_PARAMS = dict(rank=10, max_iter=5, reg_param=0.01, alpha=1.0, seed=42)
PARAMETER_SCHEMA = "rank INT, reg_param DOUBLE, alpha DOUBLE"


def fit_factors(spark: SparkSession, ratings: DataFrame, out_dir: str | None = None,
                **params) -> DataFrame:
    """Fit on ``ratings`` and save the factor table; return it as stored.

    The training rows (user, artist, rating) are written once to
    ``out_dir/ratings`` and the model is fitted from that table: training
    reads its input several times, and a narrow stored table is far cheaper to
    re-read than re-parsing and resolving the raw lines each time.  Factors go
    to ``out_dir/factors``, the model's parameters to ``out_dir/parameters``.
    """
    out_dir = out_dir or fresh_output_dir(spark, "factors")
    training = ratings.select("user_id", "artist_id", "rating")
    training.write.mode("errorifexists").parquet(f"{out_dir}/ratings")
    stored = spark.read.schema(training.schema).parquet(f"{out_dir}/ratings")
    params = MODEL_PARAMS | params
    model = factor_ops.fit_implicit_als(stored, **params)
    table = factor_ops.factor_table(model)
    table.write.mode("errorifexists").parquet(f"{out_dir}/factors")
    (spark.createDataFrame([tuple(params[p] for p in ("rank", "reg_param", "alpha"))], PARAMETER_SCHEMA)
     .write.mode("errorifexists").parquet(f"{out_dir}/parameters"))
    return spark.read.schema(table.schema).parquet(f"{out_dir}/factors")


def fit_implicit_factors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model on the alias-resolved plays under ``root``; save and return the factors."""
    return fit_factors(spark, load_ratings(spark, root), out_dir)


def saved_factors(spark: SparkSession, model_dir: str) -> DataFrame:
    """The factor table that an earlier fit saved in ``model_dir``."""
    return spark.read.schema("side STRING, id INT, features ARRAY<FLOAT>").parquet(f"{model_dir}/factors")


def _scored(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "artist_id", "score", "pos")


def recommend_from_factors(factors: DataFrame, user_id: int, k: int = 5) -> DataFrame:
    """Top ``k`` artists for ``user_id`` from a stored factor table."""
    return _scored(factor_ops.top_k_for_user(
        factor_ops.side_factors(factors, "user"), factor_ops.side_factors(factors, "item"),
        user_id, k, item_col="artist_id",
    ))


def recommend_for_user(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID,
                       k: int = 5, model_dir: str | None = None) -> DataFrame:
    """The user's top ``k`` artists, played ones included.

    The factors saved in ``model_dir`` answer, if given; else a model is fitted on ``root``.
    """
    factors = saved_factors(spark, model_dir) if model_dir else fit_implicit_factors(spark, root)
    return recommend_from_factors(factors, user_id, k)


def recommend_from_saved_model(spark: SparkSession, model_dir: str, user_ids: Iterable[int],
                               k: int = 5) -> DataFrame:
    """Top ``k`` artists of each listed user from saved factors; no plays are read, nothing is fitted.

    A user listed twice is answered once; users without saved factors get no rows.
    """
    factors = saved_factors(spark, model_dir)
    asked = spark.createDataFrame([(u,) for u in set(user_ids)], "id INT")
    users = factor_ops.side_factors(factors, "user").join(F.broadcast(asked), "id", "left_semi")
    return _scored(factor_ops.top_k_for_all_users(
        users, factor_ops.side_factors(factors, "item"), k, item_col="artist_id"))


def similar_artists(spark: SparkSession, root: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """For every artist, the ``k`` artists closest in taste: the largest cosine of their factors."""
    factors = saved_factors(spark, model_dir) if model_dir else fit_implicit_factors(spark, root)
    return factor_ops.similar_items(factor_ops.side_factors(factors, "item"), k, "artist_id")


def artists_from_favourites(spark: SparkSession, root: str, user_ids: Iterable[int] = (EXAMPLE_USER_ID,),
                            k: int = 20) -> DataFrame:
    """New artists for each listed user, found through the listeners of their favourites; fits no model."""
    return reached_artists(load_resolved_plays(spark, root), list(user_ids), fresh_output_dir(spark, "favourites"), k)


def recommend_for_all_users(spark: SparkSession, root: str, k: int = 5,
                            out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Write and return every user's top ``k`` artists.

    The factors saved in ``model_dir`` answer, if given; else a model is fitted on ``root``.
    """
    factors = saved_factors(spark, model_dir) if model_dir else fit_implicit_factors(spark, root)
    out_dir = out_dir or fresh_output_dir(spark, "recommendations")
    recs = _scored(factor_ops.top_k_for_all_users(
        factor_ops.side_factors(factors, "user"), factor_ops.side_factors(factors, "item"),
        k, item_col="artist_id",
    ))
    recs.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(recs.schema).parquet(out_dir)


def recommend_unplayed_for_user(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID,
                                k: int = 5, model_dir: str | None = None) -> DataFrame:
    """The user's top ``k`` among artists they have not played (after alias resolution)."""
    if model_dir is None:
        model_dir = fresh_output_dir(spark, "unplayed")
        fit_factors(spark, load_ratings(spark, root), model_dir)
    factors = saved_factors(spark, model_dir)
    # The training table stored by the fit holds the user's resolved plays.
    stored = spark.read.parquet(f"{model_dir}/ratings")
    played = stored.where(F.col("user_id") == F.lit(user_id)).select(F.col("artist_id").alias("id"))
    return _scored(factor_ops.top_k_unplayed_for_user(
        factor_ops.side_factors(factors, "user"), factor_ops.side_factors(factors, "item"),
        played, user_id, k, item_col="artist_id",
    ))


def attach_names(recs: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Add each recommended artist's current catalog name (NULL when not listed).

    Only catalog lines of the recommended ids are aggregated: the ``k`` ids are
    broadcast into a semi-join before the last-line-wins step.
    """
    ids = F.broadcast(recs.select("artist_id"))
    names = current_names(catalog_lines.join(ids, "artist_id", "left_semi"))
    return recs.join(F.broadcast(names), "artist_id", "left").select(
        "user_id", "artist_id", "score", "pos", "name"
    )


def named_recommendations(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID,
                          k: int = 5, model_dir: str | None = None) -> DataFrame:
    """The user's top ``k`` with artist names from the catalog."""
    return attach_names(recommend_for_user(spark, root, user_id, k, model_dir), load_catalog_lines(spark, root))


def report_lines(recs: DataFrame) -> DataFrame:
    """``(pos, line)``: one ``Rating(user,artist,score)`` line per recommendation."""
    return recs.select("pos", rating_line(F.col("user_id"), F.col("artist_id"), F.col("score")).alias("line"))


def recommendation_report(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID,
                          k: int = 5, model_dir: str | None = None) -> DataFrame:
    """The recommendation lines as the entry-point report prints them."""
    return report_lines(recommend_for_user(spark, root, user_id, k, model_dir))


def recommender_job(spark: SparkSession, root: str, user_id: int = EXAMPLE_USER_ID,
                    k: int = 5) -> DataFrame:
    """Whole recommender job: parse, resolve aliases, fit, and return the user's top ``k``."""
    return recommend_for_user(spark, root, user_id, k)


def _stamp(label: str) -> None:
    print(f"{datetime.now().isoformat(sep=' ', timespec='seconds')} starting: {label}")


def run_all_reports(spark: SparkSession, root: str, user_id: int = REPORT_USER_ID,
                    k: int = 5) -> DataFrame:
    """Program entry point: the matrix, recommender and statistics jobs, in that order.

    Prints a time stamp before each report and the recommendation lines, and
    returns the printed numbers as ``(label, value_text)``.  A failing job
    raises, so the jobs after it do not run.  Each job's result is one row (or
    ``k`` lines), so only those few values reach the driver.
    """
    _stamp("matrix report")
    matrix = matrix_summary_job(spark, root).first()
    print(f"valid matrix rows: {matrix['n_rows_text']}")
    print(f"sum of all matrix values: {matrix['total_text']}")

    _stamp("recommendations")
    for row in report_lines(recommender_job(spark, root, user_id, k)).orderBy("pos").collect():
        print(row["line"])

    _stamp("play statistics")
    stats = play_statistics_job(spark, root)
    texts = stats.select(
        grouped_integer_or_empty(F.col("n_rows")).alias("play_rows"),
        grouped_integer_or_empty(F.col("mean_frequency")).alias("mean_frequency"),
        grouped_integer_or_empty(F.col("max_frequency")).alias("max_frequency"),
    ).first()
    print(f"valid play lines: {texts['play_rows']}")
    print(f"mean number of users sharing one total: {texts['mean_frequency']}")
    print(f"largest number of users sharing one total: {texts['max_frequency']}")

    rows = [
        ("matrix_rows", matrix["n_rows_text"]),
        ("matrix_total", matrix["total_text"]),
        ("play_rows", texts["play_rows"]),
        ("mean_frequency", texts["mean_frequency"]),
        ("max_frequency", texts["max_frequency"]),
    ]
    return spark.createDataFrame(rows, "label STRING, value_text STRING")


def reports_from_text_files(spark: SparkSession, plays: str, aliases: str, matrix: str,
                            user_id: int = REPORT_USER_ID, k: int = 5) -> DataFrame:
    """:func:`run_all_reports` on three folders of plain text files, subfolders included.

    Of repeated aliases, the last line by relative path and position wins.
    """
    return run_all_reports(spark, {
        PLAY_LINES: scan_text_files(spark, plays, with_landing_time=True),
        ALIAS_LINES: scan_text_files(spark, aliases),
        MATRIX_LINES: scan_text_files(spark, matrix),
    }, user_id, k)


def add_new_users(spark: SparkSession, ratings: DataFrame, model_dir: str) -> DataFrame:
    """Give users of ``ratings`` without saved factors their own, and add them to the saved model.

    The artist factors stay as they are, so no model is fitted.  Users who rated no
    artist of the model get none.  Returns the added rows of the factor table; a
    repeated run finds nobody new.
    """
    factors = saved_factors(spark, model_dir)
    params = spark.read.schema(PARAMETER_SCHEMA).parquet(f"{model_dir}/parameters").first()
    known = factor_ops.side_factors(factors, "user").select(F.col("id").alias("user_id"))
    vectors = factor_ops.fold_in_users(
        ratings.join(known, "user_id", "left_anti"), factor_ops.side_factors(factors, "item"),
        params.rank, params.reg_param, params.alpha)
    added = fresh_output_dir(spark, "new-users")
    vectors.select(F.lit("user").alias("side"), "id", "features").write.parquet(added)
    new = spark.read.schema(factors.schema).parquet(added)
    new.write.mode("append").parquet(f"{model_dir}/factors")
    return new


def fold_in_new_users(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Artist factors from all but the newest day of play files, and that day's new users folded in.

    A file's day is the date after ``plays/`` in its name; files without one belong to
    the older plays.  The model is saved in ``model_dir``, new users included.
    """
    model_dir = model_dir or fresh_output_dir(spark, "folded-model")
    day = F.regexp_extract("file_name", r"plays/(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    newest = read_table(spark, root, PLAY_LINES).agg(F.max(day)).first()[0]
    is_newest = F.coalesce(day == F.lit(newest), F.lit(False))
    ratings = load_ratings(spark, root)
    factors = fit_factors(spark, ratings.where(~is_newest), model_dir)
    items = factors.where("side = 'item'")
    return items.union(add_new_users(spark, ratings.where(is_newest), model_dir))
