"""The operators with production parameters, each over its whole table in a folder.

Every function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns
one row per document, page or query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (
    bpe,
    exact_dedup,
    katz,
    licences,
    mixing,
    near_dedup,
    neighbours,
    prefix_trie,
    ranked_search,
    simhash,
    toxicity,
    url_rules,
)
from playlens.sources.tables import read_table


def _fold(column: str, folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` that depends on the id alone."""
    return F.crc32(F.col(column).cast("string")) % folds


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document with the same text stays (the largest id)."""
    return exact_dedup.deduplicate(read_table(spark, root, "documents"), exact_dedup.new_digest_index(spark))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of tokens and digests of its ids and of the decoded text."""
    path = bpe.vocabulary_path(None)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.tokenizer(path)
        decimal = [str(i) for i in range(max(encoder.tokens) + 1)]
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py())
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join([decimal[i] for i in ids.tolist()]).encode()).hexdigest())
                of_texts.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, root, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near copies, named by the smallest id, which is kept."""
    return near_dedup.near_duplicate_groups(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources by weight takes every document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).drop("copies")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    return katz.katz_scores(read_table(spark, root, "documents"), _fold("doc_id", 5) != 1)


# Which hosts and paths are known to be wanted.
URL_RULES = (
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every page, whether its URL is allowed or blocked, and the given rule that decides."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice, header or text in the documents, by the line on which it begins."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its group of documents with close ones."""
    return simhash.simhash_groups(read_table(spark, root, "documents"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct beginning of the conversations, after each took up to five turns of a common opening."""
    sequences = prefix_trie.turn_sequences(read_table(spark, root, "conversations"))
    return prefix_trie.prefix_trie(
        prefix_trie.with_shared_openings(sequences, every=100, length=_fold("conv_id", 6).cast("int"), longest=5))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match every benchmark item best."""
    return ranked_search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
