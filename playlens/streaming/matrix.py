"""Streaming matrix totals: row count and grand total as matrix files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.operators.matrix import matrix_totals
from playlens.sources.matrix import valid_matrix_rows
from playlens.streaming.landing import LINE_FILE_SCHEMA, landed_files
from playlens.streaming.plays import batch_writer, read_batches, start_query


def start_matrix_totals(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, continuous: bool = False, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep ``n_rows`` and ``grand_total`` of the valid matrix rows in the state store."""
    lines = landed_files(spark, landing_dir, LINE_FILE_SCHEMA, max_files_per_trigger)
    totals = matrix_totals(valid_matrix_rows(lines))
    writer = (totals.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    return start_query(writer, continuous, interval)


def stored_matrix_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals row; ``0, 0.0`` before any batch."""
    batches = read_batches(spark, out_dir, "n_rows BIGINT, grand_total DOUBLE")
    latest = batches.orderBy(F.desc("batch_id")).limit(1).drop("batch_id")
    empty = spark.createDataFrame([(0, 0.0)], "n_rows BIGINT, grand_total DOUBLE")
    return latest.unionByName(empty.where(F.lit(batches.limit(1).count() == 0)))
