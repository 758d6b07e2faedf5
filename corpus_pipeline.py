"""From raw documents to encoded training text, in five stages.

Toxic documents go, then exact and near copies; the sources are mixed to their target
weights, and what the mix takes is encoded, with the text as it decodes again.  Each
stage is a function of ``(spark, docs, root)``; its result is written before the next
stage reads it.

Null texts count as empty: they are never toxic, and one of them stays.  Columns besides
``doc_id``, ``text`` and ``source`` pass through all stages but the last, whatever their
names.  Without documents the result is empty; without labels nothing is toxic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from playlens.llm.storage import stored
from playlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on ``labels`` does not call toxic."""
    return toxicity.keep_clean(docs, toxicity.fit_toxicity(docs, read_table(spark, root, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.new_digest_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
