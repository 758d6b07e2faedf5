"""The back-off language model against a plain recursive version."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlens.llm.katz import katz_scores

END = ("end",)


class PlainModel:
    """Katz back-off as in the books, with dictionaries."""

    def __init__(self, texts, order):
        self.runs = [Counter() for _ in range(order + 1)]  # by length
        for text in texts:
            for run in self.runs_of(text, order):
                for n in range(1, order + 1):
                    self.runs[n][run[-n:]] += 1
        self.ratio = [None, *map(self.discounts, self.runs[1:])]
        self.followers = {}
        for counts in self.runs[1:]:
            for run in counts:
                self.followers.setdefault(run[:-1], []).append(run)

    @staticmethod
    def runs_of(text, order):
        words = [END] * (order - 1) + text.split() + [END]
        return [tuple(words[i: i + order]) for i in range(len(words) - order + 1)]

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        large = 6 * n[6] / n[1] if n[1] else 1
        ratio = {}
        for r in range(1, 6):
            if n[r] and large < 1:
                value = ((r + 1) * n[r + 1] / n[r] / r - large) / (1 - large)
                if 0 < value < 1:
                    ratio[r] = value
        return ratio

    def chance(self, run):
        seen = self.followers.get(run[:-1])
        if not seen:
            return self.chance(run[1:])
        counts, ratio = self.runs[len(run)], self.ratio[len(run)]
        total = sum(counts[s] for s in seen)
        left = sum((1 - ratio.get(counts[s], 1)) * counts[s] for s in seen)
        if left == 0:
            left, total = 1, total + 1
        if run in counts:
            return ratio.get(counts[run], 1) * counts[run] / total
        if len(run) == 1:
            return left / total
        return left / total / (1 - sum(self.chance(s[1:]) for s in seen)) * self.chance(run[1:])


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_recursive_model(spark, order):
    chance = random.Random(order)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(words, [1 / (i + 1) for i in range(60)], k=chance.randint(0, 30)))
             for _ in range(200)] + ["", "new words only", "w1 w2 w3 w1 w2 w3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    model = PlainModel([t for i, t in enumerate(texts) if i < 150], order)
    for r in katz_scores(docs.repartition(3), F.col("doc_id") < 150, order).collect():
        expected = sum(math.log10(model.chance(run)) for run in model.runs_of(texts[r.doc_id], order))
        assert math.isclose(r.score, expected, rel_tol=1e-9), r
    # After any context, the known words and one unseen word share all probability.
    vocabulary = [*(run[0] for run in model.runs[1]), "unseen"]
    for context in [(END,) * (order - 1), ("w0",) * (order - 1), ("w7", "w3", "unseen")[: order - 1]]:
        assert math.isclose(sum(model.chance((*context, w)) for w in vocabulary), 1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id BIGINT, text STRING")
    got = katz_scores(docs, F.lit(False)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert math.isclose(got[0].score, 3 * got[1].score)
