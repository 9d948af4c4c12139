"""Byte-level BPE by backtracking, for rank files.

Merging byte pairs in rank order gives the one sequence of tokens in which every two
neighbours are compatible: encoding just those two together leaves them as they are.
So a word is encoded by taking the longest token at each place and stepping back
when it does not fit its predecessor.  Which tokens start where comes from an
Aho-Corasick automaton over the bytes, written as Latin-1 characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import whole_text
from tidecast.llm.tokens import BatchEncoder, by_size

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How texts are split before merging: contractions, words, numbers, punctuation, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MOST_PAIRS = 1_000_000  # remembered compatibilities in a worker


class BytePairs:
    """Encoder and decoder for a vocabulary given as rank file content: a Base64 token and its rank a line."""

    def __init__(self, ranks: bytes):
        self.token = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.rank = {token.decode("latin-1"): rank for rank, token in self.token.items()}
        self._found = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self._found.add_word(token, (len(token), rank))
        self._found.make_automaton()
        self._split = regex.compile(SPLIT).findall
        self._fits: dict[tuple[int, int], bool] = {}
        self._batches = BatchEncoder(self._encode_piece)

    def merge(self, word: str) -> list[int]:
        """The ranks of a short word by merging the lowest-ranked pair until none is left."""
        parts = list(word)
        while len(parts) > 1:
            merged = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(merged)
            if best == len(self.rank):
                break
            at = merged.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.rank[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: together they encode to just these two."""
        pair = left, right
        if pair not in self._fits:
            if len(self._fits) >= MOST_PAIRS:
                self._fits.clear()
            self._fits[pair] = self.merge((self.token[left] + self.token[right]).decode("latin-1")) == [left, right]
        return self._fits[pair]

    def encode_word(self, word: str) -> list[int]:
        """The ranks of one split match, given as Latin-1 characters of its bytes."""
        if word in self.rank:
            return [self.rank[word]]
        starting: list[list[tuple[int, int]]] = [[] for _ in word]  # tokens from each place on, shortest first
        for end, (length, rank) in self._found.iter(word):
            starting[end + 1 - length].append((length, rank))
        # Each prefix has one encoding, so a place that leads nowhere once never leads anywhere.
        ranks, places, at = [], [], 0
        while at < len(word):
            while starting[at]:
                length, rank = starting[at].pop()
                if (at + length == len(word) or starting[at + length]) and (not ranks or self.fits(ranks[-1], rank)):
                    ranks.append(rank)
                    places.append(at)
                    at += length
                    break
            else:
                ranks.pop()
                at = places.pop()
        return ranks

    def _encode_piece(self, piece: str) -> list[int]:
        return [rank for word in self._split(piece) for rank in self.encode_word(word.encode().decode("latin-1"))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (with the end of the last)."""
        return self._batches.encode(texts)

    def decode(self, ranks: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ranks))


@cache
def byte_pairs(ranks: bytes) -> BytePairs:
    """The coder for a rank file's content; a worker builds it once."""
    return BytePairs(ranks)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row's whole text; a null text is an empty one and has no ids."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        for part in (part for batch in batches for part in by_size(batch)):
            ids, starts = coder.encode(part.column(1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def check_round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and return digests of both.

    (doc_id, n_tokens, ids_sha256, decoded_sha256): the ids' digest is of their decimal
    forms joined by spaces, the other one of the decoded bytes."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks)
        digits = {rank: str(rank) for rank in coder.token}
        for part in (part for batch in batches for part in by_size(batch)):
            flat, starts = coder.encode(part.column(1))
            encoded = [flat[a:b].tolist() for a, b in zip(starts.tolist(), starts[1:].tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.diff(starts)),
                pa.array([sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest() for ids in encoded], pa.string()),
                pa.array([sha256(coder.decode(ids)).hexdigest() for ids in encoded], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string")
