"""Small helpers shared by the operators: stored intermediate tables and free column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from playlens.sources.tables import fresh_output_dir


def stored(df: DataFrame, job: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """``df`` written to a new folder under the session's shared folder, and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs only a re-read.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def stored_in_buckets(df: DataFrame, job: str, key: str) -> DataFrame:
    """Like :func:`stored`, bucketed by ``key``: joins on it move only the other side."""
    spark = df.sparkSession
    path = fresh_output_dir(spark, job)
    name = f"stored_{path.rsplit('/', 1)[1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.option("path", path).option("compression", "zstd").format("parquet")
     .bucketBy(buckets, key).saveAsTable(name))
    return spark.table(name)
