"""Token counts that follow edits without counting whole texts again.

Each document keeps a tree over pieces of its text.  Pieces end where a word is followed
by white space, which no token spans, so every piece can be encoded by itself.  A tree
node holds how many characters and tokens are below it: an edit finds its pieces from the
top, encodes them again together with a neighbour if it touches a piece's edge, and
corrects the sums on the way up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

PIECE_CHARS = 256
# How texts are cut before byte-pair merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = regex.compile(r"(?s).{%d}.*?\S(?=\s)|.+" % PIECE_CHARS)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ranks_path(path: str | None) -> str:
    """``path``, or the byte-level ranks in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenTree:
    """Characters and tokens of a text's pieces, with their sums; node 1 is the top.

    The children of node ``i`` are ``2 i`` and ``2 i + 1``; pieces are the last half.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first = len(chars) // 2

    @classmethod
    def of_pieces(cls, sizes: list[int], counts: list[int]) -> TokenTree:
        half = 1 << max(len(sizes) - 1, 0).bit_length()
        tree = cls([0] * half + sizes + [0] * (half - len(sizes)), [0] * half + counts + [0] * (half - len(counts)))
        for i in range(half - 1, 0, -1):
            tree._add_up(i)
        return tree

    @classmethod
    def of_text(cls, text: str, encoder: tiktoken.Encoding) -> TokenTree:
        pieces = _PIECE.findall(text)
        return cls.of_pieces([len(p) for p in pieces], [len(encoder.encode_ordinary(p)) for p in pieces])

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def piece_at(self, position: int) -> tuple[int, int]:
        """The node of the piece with the character at ``position``, and where it begins."""
        i, begin = 1, 0
        while i < self.first:
            i *= 2
            if position >= begin + self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return i, begin

    def replace(self, text: str, start: int, end: int, new: str, encoder: tiktoken.Encoding) -> tuple[str, int]:
        """Replace ``text[start:end]``, correct the counts, and return the text and the characters encoded."""
        # A piece's first white space and the sign before it keep its edge in place.
        left, begin = self.piece_at(max(start - 1, 0))
        right, right_begin = self.piece_at(end)
        stop = right_begin + self.chars[right]
        edited = text[:start] + new + text[end:]
        region = edited[begin: stop + len(new) - (end - start)]
        touched = range(left, right + 1)
        changed = set()
        for i in touched:
            self.chars[i] = self.tokens[i] = 0
        pieces = _PIECE.findall(region)
        if len(pieces) > 4 * len(touched) + 4:  # far more text than before: a new tree stays in balance
            whole = TokenTree.of_text(edited, encoder)
            self.chars, self.tokens, self.first = whole.chars, whole.tokens, whole.first
            return edited, len(edited)
        self.chars[left], self.tokens[left] = len(region), sum(len(encoder.encode_ordinary(p)) for p in pieces)
        changed = {i // 2 for i in touched}
        while changed and max(changed):
            for i in changed:
                self._add_up(i)
            changed = {i // 2 for i in changed} - {0}
        return edited, len(region)


_TREE = "STRUCT<chars: ARRAY<INT>, tokens: ARRAY<INT>>"
_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``(doc_id, text, n_tokens, tree)`` for every row of ``docs(doc_id, text)``.

    Null texts count as empty, with no tokens.  ``ranks`` is a rank file that every
    executor can open.
    """
    path = ranks_path(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                trees = [TokenTree.of_text(t, encoder) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(texts, pa.string()),
                     pa.array([t.n_tokens for t in trees], pa.int64()),
                     pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _ARROW_TREE)],
                    ["doc_id", "text", "n_tokens", "tree"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id BIGINT, text STRING, n_tokens BIGINT, tree {_TREE}")


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """``(doc_id, text, n_tokens, tree, n_encoded, n_tokens_before)`` after the edits of every row.

    ``counted`` is a result of :func:`count_tokens` or of this function with a column
    ``edits``: an array of ``(start, end, new)``, applied in order, each in characters
    of the text as the edits before it left it.  Positions beyond the text mean its
    end; null edits or a null ``new`` change or insert nothing.  ``n_encoded`` is the
    number of characters that had to be encoded again, ``n_tokens_before`` the count
    that ``counted`` came with.
    """
    path = ranks_path(ranks)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                rows = batch.slice(at, 500)
                for row in rows.to_pylist():
                    text, again = row["text"] or "", 0
                    tree = TokenTree(row["tree"]["chars"], row["tree"]["tokens"])
                    for change in row["edits"] or []:
                        start = min(max(change["start"] or 0, 0), len(text))
                        end = min(max(change["end"] or 0, start), len(text))
                        text, n = tree.replace(text, start, end, change["new"] or "", encoder)
                        again += n
                    out.append((row["doc_id"], text, tree.n_tokens, {"chars": tree.chars, "tokens": tree.tokens}, again))
                ids, texts, counts, trees, encoded = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(trees, _ARROW_TREE), pa.array(encoded, pa.int64()), rows.column("n_tokens")],
                    ["doc_id", "text", "n_tokens", "tree", "n_encoded", "n_tokens_before"])

    return counted.select("doc_id", "text", "n_tokens", "tree", "edits").mapInArrow(
        edit, f"doc_id BIGINT, text STRING, n_tokens BIGINT, tree {_TREE}, n_encoded BIGINT, n_tokens_before BIGINT")
