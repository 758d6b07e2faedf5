"""Scoring texts with a Katz back-off language model learnt from the same corpus.

The model knows runs of up to ``order`` words, three by default.  A run seen in training
has its count, discounted by Good-Turing, over that of the words before its last one, its
context.  An unseen run backs off to the run without its first word, times a weight that
makes each context's probabilities sum to one, and so on down to single words; an unseen
word has what discounting left over.

Most runs of three words in a corpus are new, so a row per run would be many times the
text.  Documents are therefore packed into chunks of about a million words, and chunks
talk to parts of the model in *exchanges*: each chunk sends every part one row with its
sorted hashes of words, runs or contexts and what it knows of them; the part adds up what all chunks
sent, stores that as its part of the model table, and answers each chunk with one row of
values in the order asked.  A very frequent word or run costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored, stored_in_buckets
from playlens.llm.word_hashes import mix, word_hashes

CHUNK_BYTES = 8 << 20
# Entries that one part of the model adds up at a time.
PART_ENTRIES = 2_000_000
# Counts above this are reliable and not discounted.
MOST_DISCOUNTED = 5
END = np.uint64(0x5DEECE66D1234567)  # closes every text, and is the context of its first word


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte by byte, without the bytes that are always zero."""
    return keys[:1].tobytes() + pack_values(np.diff(keys))


def unpack_keys(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    steps = unpack_values(data[8:], np.uint64)
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], np.uint64), steps]))


def pack_values(values: np.ndarray) -> bytes:
    """8-byte numbers, all first bytes first, without trailing planes of zeros."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    used = max((k + 1 for k in range(8) if planes[k].any()), default=0)
    return bytes([used]) + planes[:used].tobytes() + len(values).to_bytes(8, "little")


def unpack_values(data: bytes, kind: type) -> np.ndarray:
    used, n = data[0], int.from_bytes(data[-8:], "little")
    planes = np.zeros((n, 8), np.uint8)
    if used:
        planes[:, :used] = np.frombuffer(data, np.uint8, used * n, 1).reshape(used, n).T
    return planes.reshape(-1).view(kind)


@dataclass
class Discounts:
    """Good-Turing discounts for counts up to ``MOST_DISCOUNTED``, from counts of counts."""

    ratio: np.ndarray  # by count; the last entry, 1, holds for all larger counts

    @classmethod
    def of(cls, count_of_counts: list[int]) -> Discounts:
        """``count_of_counts[r - 1]`` entries were seen ``r`` times; needs one more than are discounted."""
        n = [0.0, *map(float, count_of_counts)]
        k = MOST_DISCOUNTED
        ratio = np.ones(k + 2)
        large = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        for r in range(1, k + 1):
            if n[r] and large < 1:
                value = ((r + 1) * n[r + 1] / n[r] / r - large) / (1 - large)
                if 0 < value < 1:  # small corpora can give ratios that make no sense
                    ratio[r] = value
        return cls(ratio)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return self.ratio[np.minimum(counts, MOST_DISCOUNTED + 1)]


_CHUNKS = ("chunk BIGINT, doc_ids ARRAY<BIGINT>, training ARRAY<BOOLEAN>, ends ARRAY<BIGINT>, "
           "n_tokens BIGINT, words BINARY, tokens BINARY")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def packed(rows: pa.Table) -> pa.RecordBatch:
        hashes, begins = word_hashes(rows.column("text"))
        tokens = np.insert(hashes, begins[1:], END)
        words, tokens = np.unique(tokens, return_inverse=True)
        ends = begins[1:] + np.arange(1, len(begins))
        return pa.RecordBatch.from_pylist([{
            "chunk": number, "doc_ids": rows.column("doc_id").to_pylist(),
            "training": rows.column("training").to_pylist(), "ends": ends, "n_tokens": len(tokens),
            "words": pack_keys(words), "tokens": pack_values(tokens.astype(np.int64))}],
            schema=pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("training", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())),
                              ("n_tokens", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary())]))

    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            held.append(batch.slice(at, 200))
            size += held[-1].get_total_buffer_size() * held[-1].num_rows // max(batch.num_rows, 1)
            if size >= CHUNK_BYTES:
                yield packed(pa.Table.from_batches(held))
                number, held, size = number + 1, [], 0
    if held:
        yield packed(pa.Table.from_batches(held))


class Chunk:
    """Documents as numbers into their own sorted list of word hashes."""

    def __init__(self, row: dict):
        self.row = row
        self.words = unpack_keys(row["words"])
        self.tokens = unpack_values(row["tokens"], np.int64)
        self.ends = np.array(row["ends"], np.int64)
        self.begins = np.append(0, self.ends[:-1])
        self.in_training = np.repeat(np.array(row["training"], bool), self.ends - self.begins)
        self.runs = [self.words[self.tokens]]  # by length less one: the hash of the run that ends at each token
        self.before = []  # likewise, the hash of its context
        self.start = END  # stands for the context of a text's first word

    def _extend(self, length: int) -> None:
        while len(self.runs) < length:
            context = np.roll(self.runs[-1], 1)
            context[self.begins] = self.start
            self.before.append(context)
            self.runs.append(_joined(context, self.runs[0]))
            self.start = _joined(np.array([self.start]), np.array([END]))[0]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct runs of ``length`` words, each one's first place, and the run that ends at every token."""
        self._extend(length)
        return np.unique(_short(self.runs[length - 1]), return_index=True, return_inverse=True)

    def contexts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct contexts of runs of ``length`` words, and the context of every token."""
        self._extend(length)
        return np.unique(_short(self.before[length - 2]), return_inverse=True)


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _short(hashes: np.ndarray) -> np.ndarray:
    """56 bits keep chance collisions rare and save space."""
    return hashes & ~np.uint64(255)


def _questions(chunk: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per part of the model that any of the sorted ``keys`` belongs to."""
    bounds = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    used = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([chunk] * len(used), pa.int64()),
         pa.array([pack_keys(keys[cuts[p]: cuts[p + 1]]) for p in used], pa.binary()),
         pa.array([[pack_values(v[cuts[p]: cuts[p + 1]]) for v in values] for p in used], pa.list_(pa.binary()))],
        ["part", "chunk", "keys", "vals"])


_QUESTIONS = "part INT, chunk BIGINT, keys BINARY, vals ARRAY<BINARY>"


def _exchange(questions: DataFrame, kinds: list[type], answer: Callable, job: str) -> tuple[DataFrame, DataFrame]:
    """Add up ``vals`` by key in every part.  Returns the sums, and the answers by chunk in column ``job``.

    ``answer(sums, sent, group)`` gets the sums by key, what was sent, and each sent
    entry's key number; it returns the values to store by key, and those to send back
    by sent entry.
    """
    def add_up(table: pa.Table) -> pa.Table:
        asked = [unpack_keys(k) for k in table.column("keys").to_pylist()]
        sent = [np.concatenate([unpack_values(row[i], kind) for row in table.column("vals").to_pylist()])
                for i, kind in enumerate(kinds)]
        keys, group = np.unique(np.concatenate(asked), return_inverse=True)
        sums = [np.bincount(group, v, len(keys)).astype(v.dtype) for v in sent]
        kept, back = answer(sums, sent, group)
        cuts = np.cumsum([0, *map(len, asked)])
        n = len(asked)
        of_counts = np.bincount(np.minimum(sums[0], MOST_DISCOUNTED + 2).astype(np.int64),
                                minlength=MOST_DISCOUNTED + 3)[1: MOST_DISCOUNTED + 2]
        stats = [*of_counts.tolist(), int((sums[0] > 0).sum()), int(sums[0].sum())]
        seen = sums[0] > 0
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()] * (n + 1), pa.int32()),
            "chunk": pa.array([None, *table.column("chunk").to_pylist()], pa.int64()),
            "keys": pa.array([pack_keys(keys[seen])] + [None] * n, pa.binary()),
            "vals": pa.array([[pack_values(v[seen]) for v in kept]]
                             + [[pack_values(v[a:b]) for v in back] for a, b in zip(cuts, cuts[1:])],
                             pa.list_(pa.binary())),
            "stats": pa.array([stats] + [None] * n, pa.list_(pa.int64())),
        })

    both = stored(questions.groupBy("part").applyInArrow(add_up, f"{_QUESTIONS}, stats ARRAY<BIGINT>"), job)
    answers = both.where("chunk IS NOT NULL").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("part", "vals"))).alias(job))
    return both.where("chunk IS NULL"), stored_in_buckets(answers, job, "chunk")


def _stats(sums: DataFrame) -> list[int]:
    """Counts of counts, distinct entries and their total, over all parts."""
    row = sums.agg(*[F.sum(F.col("stats")[i]) for i in range(MOST_DISCOUNTED + 3)]).first()
    return [int(v or 0) for v in row]


def _answers(row: dict, job: str, kinds: list[type]) -> list[np.ndarray]:
    return [np.concatenate([unpack_values(a["vals"][i], kind) for a in row[job]]) for i, kind in enumerate(kinds)]


@dataclass
class WordModel:
    """Probabilities of single words: discounted counts, and what is left for unseen words."""

    discounts: Discounts
    total: float
    unseen: float

    @classmethod
    def of(cls, stats: list[int]) -> WordModel:
        discounts, total = Discounts.of(stats[: MOST_DISCOUNTED + 1]), stats[-1]
        left = sum((1 - discounts.ratio[r]) * r * stats[r - 1] for r in range(1, MOST_DISCOUNTED + 1))
        # Where nothing was discounted, unseen words get the share of one more token.
        return cls(discounts, total if left else total + 1, left / total if left else 1 / (total + 1))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts(counts) * counts / self.total, self.unseen)


@dataclass
class KatzModel:
    """What every chunk needs to work out its tokens' probabilities from the answers it got."""

    of_word: WordModel
    discounts: list[Discounts]  # of runs of two words, of three, and so on

    def chances(self, chunk: Chunk, longest: int) -> np.ndarray:
        """The probability of every token after up to ``longest - 1`` words."""
        if longest == 1:
            return self.of_word(_answers(chunk.row, "katz_words", [np.int64])[0])[chunk.tokens]
        seen, = _answers(chunk.row, f"katz_ngrams_{longest}", [np.int64])
        seen = (seen // 2)[chunk.ngrams(longest)[2]]
        whole, weight = _answers(chunk.row, f"katz_contexts_{longest}", [np.int64, float])
        context = chunk.contexts(longest)[1]
        return np.where(seen > 0, self.discounts[longest - 2](seen) * seen / whole[context],
                        weight[context] * self.chances(chunk, longest - 1))


def katz_scores(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``, learning from the rows where ``training`` holds.

    Words are lower-cased in A-Z; every text ends in one more token, its end.  A word's
    probability depends on up to ``order - 1`` words before it.  Returns
    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``:
    ``n_known`` tokens occur in training texts, which hold ``train_tokens`` tokens;
    ``base_score`` and ``score`` are log10 probabilities of the text, by single words
    with 0.5 added to each count, and by the back-off model.  Null and empty texts are
    an end alone.  A null ``training`` counts as held out.  Repeated rows count as often
    as they occur.  An empty table gives an empty result; without any training text all
    words are equally unseen.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = stored_in_buckets(rows.mapInArrow(_chunks, _CHUNKS), "katz-chunks", "chunk")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    parts = -(-tokens // PART_ENTRIES) or 1

    def asked(known: DataFrame, question: Callable) -> DataFrame:
        """The questions of all chunks; ``question(chunk)`` gives sorted keys and lists of values."""
        def ask(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    yield _questions(row["chunk"], *question(Chunk(row)), parts)

        return known.mapInArrow(ask, _QUESTIONS)

    def count_words(c):
        return c.words, [np.bincount(c.tokens[c.in_training], minlength=len(c.words))]

    words, answers = _exchange(asked(chunks, count_words), [np.int64],
                               lambda sums, sent, group: (sums, [sums[0][group]]), "katz_words")
    *word_stats, n_distinct, n_train = _stats(words)
    model = KatzModel(WordModel.of([*word_stats, n_distinct, n_train or 1]), [])
    known = chunks.join(answers.hint("merge"), "chunk")
    for length in range(2, order + 1):
        known = _learn_runs(chunks, known, asked, model, length)

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                c = Chunk(row)
                counts = _answers(row, "katz_words", [np.int64])[0][c.tokens]
                base = np.log10((counts + 0.5) / (n_train + 0.5 * (n_distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([not t for t in row["training"]], pa.bool_()),
                     pa.array(c.ends - c.begins), pa.array(np.add.reduceat((counts > 0).astype(np.int64), c.begins)),
                     pa.array(np.full(len(c.ends), n_train)), pa.array(np.add.reduceat(base, c.begins)),
                     pa.array(np.add.reduceat(np.log10(model.chances(c, order)), c.begins))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return known.mapInArrow(
        score, "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
               "base_score DOUBLE, score DOUBLE")


def _learn_runs(chunks: DataFrame, known: DataFrame, asked: Callable, model: KatzModel, length: int) -> DataFrame:
    """Add runs of ``length`` words to ``model``; ``known`` with each chunk's answers about them."""
    def count_runs(c):
        keys, _, run = c.ngrams(length)
        return keys, [np.bincount(run[c.in_training], minlength=len(keys))]

    def one_owner(sums, sent, group):
        """The sum, doubled, plus one for the first chunk that counted the run."""
        counted = np.flatnonzero(sent[0])
        _, first = np.unique(group[counted], return_index=True)
        back = sums[0][group] * 2
        back[counted[first]] += 1
        return sums, [back]

    runs, answers = _exchange(asked(chunks, count_runs), [np.int64], one_owner, f"katz_ngrams_{length}")
    discounts = Discounts.of(_stats(runs)[: MOST_DISCOUNTED + 1])
    known = known.join(answers.hint("merge"), "chunk")

    def follow_contexts(c):
        """What each context's runs add up to, each run told by its owner alone."""
        answer, = _answers(c.row, f"katz_ngrams_{length}", [np.int64])
        own = answer % 2 == 1
        counts, at = answer[own] // 2, c.ngrams(length)[1][own]
        keys, context = c.contexts(length)
        context, n = context[at], len(keys)
        return keys, [np.bincount(context, counts, n).astype(np.int64),
                      np.bincount(context, (1 - discounts(counts)) * counts, n).astype(float),
                      np.bincount(context, model.chances(c, length - 1)[at], n).astype(float)]

    unseen = model.of_word.unseen

    def weights(sums, sent, group):
        """Each context's total, and the weight of the words unseen after it."""
        total, left, followers = sums
        whole = np.where(left > 0, total, total + 1)  # as for single words
        left = np.where(left > 0, left, 1.0)
        weight = np.where(total > 0, left / whole / np.maximum(1 - followers, unseen), 1.0)
        return [whole, weight], [whole[group], weight[group]]

    _, answers = _exchange(asked(known, follow_contexts), [np.int64, float, float], weights,
                           f"katz_contexts_{length}")
    model.discounts.append(discounts)
    return known.join(answers.hint("merge"), "chunk")
