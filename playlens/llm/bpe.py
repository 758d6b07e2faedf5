"""Encoding and decoding with a byte-pair vocabulary whose words end in a marker.

The vocabulary file is in the format of the ``tokenizers`` library: words are runs of
letters, single digits or runs of other signs in lower-cased NFC text; a word's UTF-8
bytes are written as printable characters, and its last part carries the end marker.

Within a word, merges work on two short lists: the boundaries of the current parts and
the rank of every pair of neighbours.  The lowest rank is looked up, the boundary inside
that pair is deleted, and the ranks on both sides are refreshed.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Words kept in each Python worker with their ids; the memory is emptied when full.
KNOWN_WORDS = 400_000
# Above so many parts, a search through all ranks for every merge would take too long.
SHORT_WORD = 200
_NO_MERGE = 1 << 60
# White space to Python's str.split(), but signs to the vocabulary's word pattern.
_CONTROLS = regex.compile("[\x1c-\x1f]")


def _printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file, with a memory of the words seen."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ranks = {(a, b): k for k, (a, b) in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        # By joined part: the merge's rank, then the length of its left side.
        self.merges = {a + b: rank << 8 | len(a) for (a, b), rank in self.ranks.items()}
        pattern = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.any_special = regex.compile(
            "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.bytes = _printable_bytes()
        self.known: dict[str, bytes] = {}

    def parts(self, word: str) -> list[str]:
        """The parts that merging leaves of ``word``, its last one with the end marker."""
        if len(word) > SHORT_WORD:
            return self._parts_of_long(word)
        whole, get, last = word + self.end, self.merges.get, len(word) - 1
        bounds = [*range(len(word)), len(whole)]
        ranks = [get(whole[i: i + 2], _NO_MERGE) for i in range(last - 1)]
        if last:
            ranks.append(get(whole[last - 1:], _NO_MERGE))
        while ranks:
            lowest = min(ranks)
            if lowest == _NO_MERGE:
                break
            i = ranks.index(lowest)
            del bounds[i + 1], ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    rank = get(whole[bounds[k]: bounds[k + 2]], _NO_MERGE)
                    # The same letters may also meet in parts that no merge joins.
                    ranks[k] = rank if rank & 255 == bounds[k + 1] - bounds[k] else _NO_MERGE
        return [whole[a:b] for a, b in zip(bounds, bounds[1:])]

    def _parts_of_long(self, word: str) -> list[str]:
        """The same for words of any length, with the ranks in a heap."""
        parts: list[str | None] = [*word[:-1], word[-1] + self.end]
        following, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and following[i] < len(parts):
                pair = (parts[i], parts[following[i]])
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, *pair))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = following[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = a + b, None
            following[i] = following[j]
            if following[j] < len(parts):
                before[following[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _learn(self, chunk: str) -> None:
        """Remember the ids of a run of text without white space."""
        if not chunk.isalpha():
            pieces = self.pieces.findall(chunk)
            if pieces != [chunk]:
                for piece in pieces:
                    if piece not in self.known:
                        self._learn(piece)
                self.known[chunk] = b"".join([self.known[p] for p in pieces])
                return
        word = chunk if chunk.isascii() and chunk.isprintable() else "".join([self.bytes[b] for b in chunk.encode()])
        ids = self.ids
        self.known[chunk] = array("i", [ids[p] for p in self.parts(word)]).tobytes()

    def _encode_ordinary(self, text: str) -> bytes:
        if not text.isascii():
            # Final sigma is an ordinary sigma to the vocabulary.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = regex.split(r"\s+", text) if _CONTROLS.search(text) else text.split()
        known = self.known
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            pass
        new = {c for c in chunks if c not in known}
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set(chunks)
        for chunk in new:
            self._learn(chunk)
        return b"".join([known[c] for c in chunks])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for null.  Special tokens' names stand for their ids."""
        if not text:
            return np.zeros(0, np.int32)
        out, done = [], 0
        for found in self.any_special.finditer(text):
            out += [self._encode_ordinary(text[done: found.start()]),
                    np.int32(self.special[found[0]]).tobytes()]
            done = found.end()
        out.append(self._encode_ordinary(text[done:]))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by spaces, as the file names no decoder; unknown ids are left out."""
        try:
            return " ".join([self.tokens[i] for i in ids.tolist()])
        except KeyError:
            return " ".join([self.tokens[i] for i in ids.tolist() if i in self.tokens])


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordBpe:
    """One encoder per vocabulary file and Python process."""
    return WordBpe(path)


def vocabulary_path(path: str | None) -> str:
    """``path``, or the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs(doc_id, text)``.

    ``vocabulary`` is a file that every executor can open.  Null and empty texts have
    no ids; repeated rows get equal results; an empty table gives an empty result.
    With ``decoded``, a column ``text`` holds what the ids decode to, as from
    :func:`decode_documents`, but without further Python workers and their vocabularies.
    """
    path = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [bpe.encode(t.as_py()) for t in rows.column("text")]
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))
                columns = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(sizes), "ids": lists}
                if decoded:
                    columns["text"] = pa.array([bpe.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>" + (", text STRING" if decoded else ""))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the decoded ``text`` of its column ``ids``; null ids give an empty text.

    A column ``text`` that is there already is replaced.
    """
    path = vocabulary_path(vocabulary)
    encoded = encoded.drop("text")
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            texts = [bpe.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))
