"""Find licences in documents: notices, standard headers and whole licence texts.

A passage is compared with a template by the Dice coefficient of their sets of word pairs
(twice the common pairs over both sets' sizes).  Passages run across line ends, and may
begin and end within lines.  One pass over a document finds its pairs that any template
has; only these are compared further.  To reach the threshold, a passage must have a
certain number of the template's pairs and must not be too long, so a document meets only
the templates of which it has enough pairs.  Built-in functions do all the work.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
# Templates of fewer word pairs are notices; more are headers and texts, which may hold notices.
NOTICE_PAIRS = 20
# Slots for the pairs of all templates together; more only make each comparison shorter.
ALL_SLOTS = 4096

# Notices by which works name their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}


def normalised_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def known_templates() -> list[tuple[str, str]]:
    """SPDX identifiers with the notices, standard headers and full texts that tell them."""
    texts = sorted((f.name, f.read_text("utf-8")) for f in (files("playlens.llm") / "licence_texts").iterdir()
                   if f.name.endswith(".txt"))
    return [*NOTICES.items(), *((name.removesuffix(".txt").removesuffix(".header"), text) for name, text in texts)]


def word_pairs(words: Column) -> Column:
    """Pairs of neighbouring words in order; none for fewer than two words."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat_ws(" ", a, b))


# A template's pairs dealt by hash into slots of about 16, so that a text's pair is compared with few of them.
_SLOTS = """transform(sequence(0, size(wanted) div 16), s ->
    filter(wanted, w -> pmod(xxhash64(w), size(wanted) div 16 + 1) = s))"""
# Those of the ``positions`` in a text at which it has a pair of the ``slots``.
_AT = """filter({positions}, i -> array_contains(
    {slots}[cast(pmod(xxhash64(pairs[i - 1]), size({slots})) AS INT)], pairs[i - 1]))"""
# Beginnings (numbers into ``at``) that are followed by enough of the template's pairs closely enough.
_BEGINS = """filter(sequence(1, size(at)), k -> k + least - 1 <= size(at)
    AND at[k + least - 2] - at[k - 1] < most AND (k = 1 OR at[k - 1] > at[k - 2] + 1))"""
# For each beginning, the ends that are neither too near nor too far.
_PASSAGES = """transform(begins, k -> transform(
    filter(sequence(k + least - 1, least(k + most - 1, size(at))),
           e -> at[e - 1] - at[k - 1] < most AND (e = size(at) OR at[e] > at[e - 1] + 1)),
    e -> struct(least(e - k + 1, size(wanted)) / (at[e - 1] - at[k - 1] + 1 + size(wanted)) AS likeness,
                at[e - 1] AS last, at[k - 1] AS first)))"""
_COMPARED = """transform(passages, p -> struct(p.first, p.last,
    size(array_distinct(slice(pairs, p.first, p.last - p.first + 1))) AS size,
    size(array_intersect(slice(pairs, p.first, p.last - p.first + 1), wanted)) AS common))"""
# Passages of one document, the best first; those that overlap an earlier one go.
_WITHOUT_OVERLAPS = """aggregate(array_sort(found), slice(found, 1, 0), (kept, f) ->
    if(exists(kept, k -> k.first <= f.last AND f.first <= k.last), kept, array_append(kept, f)))"""
# The line that holds the passage's first word: one more than the lines that end before it.
_LINE_NO = """aggregate(line_sizes, named_struct('words', 0, 'line', 0), (a, n) ->
    named_struct('words', a.words + n, 'line', a.line + if(a.words < hit.first, 1, 0)), a -> a.line)"""


def scan_licences(
    docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """``(doc_id, line_no, licence, similarity, line)``: every licence found in ``docs(doc_id, text)``.

    ``templates`` are pairs of a licence and a text, by default :func:`known_templates`.
    A passage is reported if its coefficient reaches ``threshold`` (over 0), by the line
    on which it begins; lines end at U+000A and are numbered from 1.  Of overlapping
    passages headers and texts hide the notices in them; else the most similar stays,
    then the one with the most common pairs, then the first name.  Null and empty texts, and
    texts or templates of fewer than two words, match nothing.  Rows that repeat
    ``doc_id`` and text count as one.
    """
    spark = docs.sparkSession
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    wanted = (
        spark.createDataFrame(list(known_templates() if templates is None else templates),
                              "licence STRING, template STRING")
        .select("licence", word_pairs(normalised_words(F.col("template"))).alias("template"))
        .select("licence", F.array_distinct("template").alias("wanted"),
                F.floor(F.size("template") * high + 1e-9).cast("int").alias("most"))
        .where("size(wanted) > 0")
        .withColumn("least", F.ceil(F.size("wanted") * low - 1e-9).cast("int"))
        .withColumn("slots", F.expr(_SLOTS))
    )
    # One row: the pairs of all templates by slot.
    slot = F.pmod(F.xxhash64("pair"), F.lit(ALL_SLOTS))
    every = (
        spark.range(ALL_SLOTS).join(
            wanted.select(F.explode("wanted").alias("pair")).distinct()
            .groupBy(slot.alias("id")).agg(F.collect_list("pair").alias("slot")), "id", "left")
        .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("slot", F.expr("array()")).alias("slot")))).alias("s"))
        .select(F.col("s.slot").alias("all_slots")))
    pairs = (
        docs.select("doc_id", "text", normalised_words(F.col("text")).alias("words"))
        .select("doc_id", "text", word_pairs(F.col("words")).alias("pairs"))
        .join(F.broadcast(every))
        .select("doc_id", "text", "pairs", F.expr(_AT.format(
            positions="if(size(pairs) > 0, sequence(1, size(pairs)), array())", slots="all_slots")).alias("known"))
        .withColumn("known_pairs", F.expr("transform(known, i -> pairs[i - 1])"))
    )
    # No best passage begins or ends with a pair that the template lacks, or next to one that it has.
    passages = (
        pairs.join(F.broadcast(wanted), (F.size("known") >= F.col("least"))
                   & (F.size(F.array_intersect("known_pairs", "wanted")) >= F.col("least")))
        .withColumn("at", F.expr(_AT.format(positions="known", slots="slots")))
        .withColumn("begins", F.expr(_BEGINS))
        .withColumn("passages", F.expr(_PASSAGES))
        # Notices often stand side by side, so all their ends are tried; a long text's best end will do.
        .withColumn("passages", F.when(F.size("wanted") < NOTICE_PAIRS, F.flatten("passages"))
                    .otherwise(F.expr("filter(transform(passages, p -> array_max(p)), p -> p IS NOT NULL)")))
        .withColumn("passage", F.expr(_COMPARED))
        # A plain explode would have its input worked out once more, as a condition of the join above.
        .select("doc_id", "text", "licence", F.size("wanted").alias("wanted"),
                F.explode_outer("passage").alias("passage"))
        .select("doc_id", "text", "licence", "wanted", "passage.*")
        .withColumn("similarity", 2 * F.col("common") / (F.col("size") + F.col("wanted")))
        .where(F.col("similarity") >= threshold)
    )
    return (
        passages.groupBy("doc_id", "text")
        .agg(F.collect_set(F.struct((F.col("wanted") < NOTICE_PAIRS).alias("notice"),
                                    (-F.col("similarity")).alias("unlike"), (-F.col("common")).alias("less"),
                                    "licence", "first", "last")).alias("found"))
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("line_sizes", F.transform("lines", lambda line: F.size(normalised_words(line))))
        .withColumn("hit", F.explode(F.expr(_WITHOUT_OVERLAPS)))
        .withColumn("line_no", F.expr(_LINE_NO))
        .select("doc_id", "line_no", "hit.licence", (-F.col("hit.unlike")).alias("similarity"),
                F.element_at("lines", F.col("line_no")).alias("line"))
    )
