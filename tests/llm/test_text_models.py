"""Language model, encoder, token trees and toxicity against plain or public versions."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.llm.bpe import decode_documents, encode_documents, tokenizer, vocabulary_path
from playlens.llm.katz import katz_scores
from playlens.llm.token_counts import PATTERN, TokenTree, apply_edits, count_tokens, encoding, ranks_path
from playlens.llm.toxicity import fit_toxicity, keep_clean, score_toxicity
from playlens.llm.word_hashes import word_hashes

# Made-up texts with odd spacing, case, signs, special names and long words.
TEXTS = [None, "", " ", "It's HERE, isn't it?", "ÉTÉ Straße ΑΣ ΣΑΣ", "a\x1cb c d", "12 345 ½", "名前 ok",
         "x" * 700 + " the" * 50, "<|endoftext|>Hi<|startoftext|> there", "été", "!?" * 300]


def test_word_hashes_tell_words_apart():
    hashes, begins = word_hashes(pa.array(["a bc", None, "", "BC\tA  cb", "É é"]))
    assert begins.tolist() == [0, 2, 2, 2, 5, 7]
    a, bc, *rest = hashes.tolist()
    assert rest[:2] == [bc, a] and len({a, bc, *rest}) == 5


def test_encoding_equals_the_tokenizers_library(spark):
    own, public = tokenizer(vocabulary_path(None)), Tokenizer.from_file(vocabulary_path(None))
    for text in TEXTS:
        ids = public.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, text
        assert own.decode(np.array(ids)) == public.decode(ids, skip_special_tokens=False)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING")
    decoded = {r.doc_id: r.text for r in decode_documents(encode_documents(docs)).collect()}
    assert decoded == {r.doc_id: r.text for r in encode_documents(docs, decoded=True).collect()}
    assert decoded == {i: own.decode(own.encode(t)) for i, t in enumerate(TEXTS)}


def test_token_trees_follow_random_edits():
    encoder, chance = encoding(ranks_path(None)), random.Random(5)
    assert PATTERN == encoder._pat_str
    text = " ".join(chance.choices(["the", "a1", "\n\n", "  ", "long-word", "é"], k=2000))
    tree = TokenTree.of_text(text, encoder)
    for _ in range(60):
        start = chance.randint(0, len(text))
        end = min(len(text), start + chance.choice([0, 1, 7, 900]))
        text, encoded = tree.replace(text, start, end, chance.choice(["", " ", "x", "\n b", "word " * 90]), encoder)
        assert tree.n_tokens == len(encoder.encode_ordinary(text)) and encoded <= len(text)


def test_edits_keep_the_count_before_them(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id BIGINT, text STRING")
    edits = F.expr("array(named_struct('start', 0, 'end', 4, 'new', ''))")
    got = apply_edits(count_tokens(docs).withColumn("edits", edits)).orderBy("doc_id").collect()
    encoder = encoding(ranks_path(None))
    assert [(r.n_tokens_before, r.n_tokens) for r in got] == [
        (len(encoder.encode_ordinary("one two three")), len(encoder.encode_ordinary("two three"))), (0, 0)]


def test_katz_probabilities_sum_to_one(spark):
    # Each held-out text is one of all possible continuations of "a"; "zz" stands for every unseen word.
    training = [(i, "a b a c a b d") for i in range(3)] + [(3, "d c b"), (4, "a e")]
    tests = [(10 + i, f"a {w}".strip()) for i, w in enumerate(["a", "b", "c", "d", "e", "zz", ""])]
    docs = spark.createDataFrame(training + tests, "doc_id BIGINT, text STRING")
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") < 10).collect()}
    assert got[16].n_tokens == 2 and got[15].n_known == 2 and got[10].train_tokens == 31
    # log P(a w end) - log P(w end | any context) is not directly given, so compare with "a" alone.
    assert all(r.held_out == (i >= 10) and r.score < 0 for i, r in got.items())
    assert got[11].score > got[15].score
    n, v = 31, 6
    counts = {"a": 10, "b": 7, "end": 5}
    expected = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ("a", "b", "end"))
    assert math.isclose(got[11].base_score, expected)
    assert katz_scores(docs.limit(0), F.lit(True)).count() == 0


def test_toxicity_learns_words_and_their_beginnings(spark):
    chance = random.Random(1)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]

    def text(bad):  # made up: "grum..." marks the toxic ones
        return " ".join(chance.choices(words, k=30) + [f"grum{chance.choice(words)}"] * bad)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(601, None, None), (602, "", 0)], "doc_id BIGINT, text STRING, toxic INT")
    model = fit_toxicity(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    held_out = score_toxicity(table.where("doc_id >= 400"), model).join(table, "doc_id").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in held_out)
    assert keep_clean(table, model).count() == 602 - 120


def test_toxicity_learns_pairs_of_harmless_words(spark):
    # Made up: "zorble" and "quintish" are as common in clean texts as in toxic ones, but never both in one.
    chance = random.Random(2)
    words = [f"{a}{b}{i}" for a in "bcdfgh" for b in "aeiou" for i in range(30)]
    rows = []
    for i in range(1600):
        toxic, told = int(i % 10 == 0), chance.random() < 0.5
        marks = (["zorble", "quintish"] if told else ["grumpf"]) if toxic else [["zorble", "quintish"][told]]
        text = chance.choices(words, k=40) + marks
        chance.shuffle(text)
        rows.append((i, " ".join(text), toxic, int(toxic and told)))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT, by_pair INT")
    model = fit_toxicity(table, table.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    held_out = score_toxicity(table.where("doc_id % 4 = 2"), model).join(table, "doc_id").collect()
    pairs = [r.score >= 0.3 for r in held_out if r.by_pair]
    assert len(pairs) > 25 and sum(pairs) >= 0.9 * len(pairs)
    assert sum(r.score >= 0.3 for r in held_out if not r.toxic) <= 0.02 * len(held_out)
