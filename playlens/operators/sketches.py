"""Approximate statistics with stated error bounds, in bounded memory.

* Distinct counts use Spark's DataSketches HyperLogLog (``hll_sketch_agg``):
  a compact binary sketch of ``2^lg_k`` registers built in every task and
  merged; its relative standard error is about ``0.8 / sqrt(2^lg_k)``.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``): the
  returned value is a data value whose rank is within ``1 / accuracy`` of the
  requested one.
* Heavy hitters are exact: hash buckets of keys are summed first, and only keys in
  heavy buckets are totalled one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, column: str, name: str, lg_k: int = 16, fan_in: int = 1024
) -> DataFrame:
    """One row: the HyperLogLog estimate of distinct ``column`` values, as BIGINT.

    With the default ``lg_k`` of 16 the standard error is about 0.3%, so a 2%
    error lies more than five standard errors away; each task's sketch is a
    few tens of kilobytes, however many rows it reads.  Small cardinalities are
    counted exactly.  NULLs are ignored.  Sketches are merged in two levels:
    the tasks' sketches are unioned in at most ``fan_in`` groups in parallel,
    and only those are unioned in one final task, however many tasks read the
    input.
    """
    buckets = df.select(
        F.col(column), F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_bucket")
    )
    partial = buckets.groupBy("_bucket").agg(F.hll_sketch_agg(F.col(column), lg_k).alias("_sketch"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return partial.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], name: str, accuracy: int = 2_000
) -> DataFrame:
    """One row per probability ``q``: a value of ``column`` at rank within ``1/accuracy`` of ``q``.

    The default rank error of 0.0005 is half of a 0.001 budget while keeping
    each task's summary small; all task summaries are merged in one final
    task.  No rows when ``df`` is empty.
    """
    sketch = df.agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in probabilities]), accuracy)
        .alias("_values")
    )
    probs = F.array(*[F.lit(float(q)) for q in probabilities])
    return sketch.where(F.col("_values").isNotNull()).select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("_values").alias("v"))).alias("_p")
    ).select(F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias(name))


def heavy_hitters(
    df: DataFrame,
    key: str,
    weight: str,
    fraction: float,
    buckets: int = 65_536,
    total_name: str = "total_estimate",
) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``fraction`` of the grand total.

    Keys are hashed into a fixed number of buckets, and each bucket's |weight| is
    summed.  A key is never heavier than its bucket, so only the keys of heavy
    buckets are then totalled one by one: no heavy key is missed, and the totals
    are exact.  Rows with a null key count towards the grand total only.
    """
    data = df.select(key, F.col(weight).cast("double").alias(weight),
                     F.pmod(F.hash(key), F.lit(buckets)).alias("_bucket"))
    sums = data.groupBy("_bucket").agg(
        F.sum(weight).alias("_total"), F.sum(F.abs(weight)).alias("_most")).checkpoint()
    threshold = F.lit(fraction * (sums.agg(F.sum("_total")).first()[0] or 0.0))
    heavy = sums.where(F.col("_most") >= threshold).select("_bucket")  # at most ``buckets`` rows
    return (
        data.where(F.col(key).isNotNull()).join(F.broadcast(heavy), "_bucket", "left_semi")
        .groupBy(key).agg(F.sum(weight).alias(total_name))
        .where(F.col(total_name) >= threshold)
    )
