"""Exact deduplication against a stored index of text digests.

The index is a Parquet table with one row per distinct text ever seen (the SHA-256
digest and the document that stands for it), bucketed and sorted by digest.  A new
batch is reduced to one row per text, its unknown texts are found by a sort-merge
anti-join and appended; the stored side of the join is never shuffled.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.storage import free_name, stored
from playlens.sources.tables import fresh_output_dir


@dataclass(frozen=True)
class DigestIndex:
    """The index stored in the folder ``path``, in ``buckets`` buckets.

    The folder may be new or hold an index from earlier sessions with as many
    buckets.  One writer at a time; repeating a batch that was already appended
    gives the same results again and appends nothing.
    """

    path: str
    buckets: int = 64

    def table(self, spark: SparkSession) -> str:
        """The name under which the index is registered in this session's catalog."""
        name = f"text_digests_{hashlib.md5(self.path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(self.buckets)} BUCKETS "
            f"LOCATION '{self.path}'")
        return name


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``; other columns are not read.
    Texts are compared as they are, null as empty.  ``keep_id`` is the document that
    stands for the text: the one already in the index, else the largest ``doc_id`` of
    this batch, which is appended.  ``group_size`` counts the batch's rows with the
    text.  Repeated rows get equal results, so all copies of a kept row are marked
    kept.  Rows whose ``doc_id`` is null never stand for a text that another row has.
    """
    spark = docs.sparkSession
    name = index.table(spark)
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    unknown = groups.join(spark.table(name).hint("merge"), "digest", "left_anti")
    unknown.select("digest", "keep_id").write.insertInto(name)
    owners = stored(
        groups.drop("keep_id").join(spark.table(name).hint("merge"), "digest")
        .select("digest", "keep_id", "group_size"), "text-owners")
    return digests.join(owners, "digest").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_digest_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a new folder under the session's shared folder."""
    return DigestIndex(fresh_output_dir(spark, "digest-index"), buckets)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row of ``docs`` for every text that the index did not have, with all its columns.

    The row with the largest ``doc_id`` stays; of rows that repeat both text and
    ``doc_id``, any one.
    """
    digest = free_name(docs, "digest")
    kept = (deduplicate(docs, index).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest")).distinct())
    rows = docs.withColumn(digest, text_digest(F.col("text")))
    return (
        rows.join(kept, (rows[digest] == kept.kept_digest) & rows.doc_id.eqNullSafe(kept.kept_id), "left_semi")
        .dropDuplicates([digest]).select(*[F.col(f"`{c}`") for c in docs.columns])
    )
