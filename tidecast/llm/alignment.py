"""Which tokens of two tokenizers cover the same text.

Both tokenizers read a space and the text.  Tokens are grouped up to every byte at which
a token of both tokenizers ends; the two tokens that end there are linked.  Texts are
aligned many at a time with array operations.

Tokenizer A is a byte-level BPE (tokenizers library), B a piece model (sentencepiece).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.columns import whole_text
from tidecast.llm.tokens import BatchEncoder, by_size, byte_letters, library_encoder

BATCH_BYTES = 250_000  # text aligned at once; a longer document is aligned alone
BATCH_LINKS = 250_000  # links counted at once
MOST_PIECES = 150_000  # remembered pieces of tokenizer A
LINK = "<u8"  # a link is written as its A id times 2**32 plus its B id


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer definition, by id."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    by_id = {number: bytes(byte_of[letter] for letter in token) for token, number in vocabulary.items()}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a space follows anything but a space."""
    at = np.flatnonzero(data[1:] == 32) + 1
    return at[data[at - 1] != 32]


class WordEncoder(BatchEncoder):
    """Encoder of a sentencepiece model for texts that begin with a space; ``tokens`` are the bytes of each token.

    No merge joins a word with a space after it, so the distinct words of a batch are
    encoded in one call.  A single space that ends a text is a word too.  A word whose
    tokens spell something else (one that holds the space mark itself) gets none."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces of more than one word")
        self.tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self._space = [self._model.piece_to_id("▁")]  # the library puts no space before an empty text
        super().__init__(self._encode_word, word_starts)

    def _spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _encode_word(self, word: str) -> list[int]:
        return self._encode_distinct(np.array([word.encode()], dtype=object))[0].tolist()

    def _encode_distinct(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [ids or self._space for ids in self._model.encode([word[1:] for word in pieces], num_threads=1)]
        if self._spell(chain.from_iterable(found)) != b"".join(pieces):
            found = [ids if self._spell(ids) == word else [] for ids, word in zip(found, pieces, strict=True)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())), sizes


@cache
def piece_encoder(model: bytes) -> tuple[BatchEncoder, list[bytes]]:
    """Encoder of a sentencepiece model (see ``WordEncoder``), and the bytes of each token."""
    encoder = WordEncoder(model)
    return encoder, encoder.tokens


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, definition: str, model: bytes):
        self._a, a_tokens = library_encoder(definition, MOST_PIECES), byte_level_tokens(definition)
        self._b, b_tokens = piece_encoder(model)
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (a_tokens, b_tokens)]
        written = [b"%d," % i for i in range(max(len(a_tokens), len(b_tokens)))]
        self._written = np.array(written).view(np.uint8).reshape(len(written), -1)
        self._lengths = np.array([len(w) for w in written])

    def _group(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """The groups of two token sequences over the same bytes.

        Returns them as text ``a1,a2|b1;a3|b2;``, where each group's text ends, the byte
        at which each group ends, and the links."""
        a_ends, b_ends = (np.cumsum(size[ids]) for ids, size in zip((a, b), self._sizes, strict=True))
        ended = np.zeros(int(a_ends[-1]) + 1, dtype=np.int8)
        ended[a_ends] += 1
        ended[b_ends] += 1
        a_last, b_last = np.flatnonzero(ended[a_ends] == 2), np.flatnonzero(ended[b_ends] == 2)  # last tokens of the groups
        # A group's A ids come before its B ids, and both after those of the groups before it.
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
        numbers = np.empty(len(a) + len(b), dtype=np.uint32)
        numbers[a_place], numbers[b_place] = a, b
        signs, lengths = self._written[numbers], self._lengths[numbers]
        for at, mark in (a_place[a_last], "|"), (b_place[b_last], ";"):
            signs[at, lengths[at] - 1] = ord(mark)
        text = signs[np.arange(signs.shape[1]) < lengths[:, None]].tobytes()
        return text, np.cumsum(lengths)[b_place[b_last]], a_ends[a_last], (a[a_last].astype(LINK) << np.uint64(32)) | b[b_last].astype(LINK)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
        """For each text its number of A and B tokens, its groups and its links.

        A text that is empty or that the tokens of one side don't spell has none."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        wanted = np.where(np.asarray(pc.binary_length(texts)) > 0, np.asarray(pc.binary_length(spaced)), -1)
        encoded = [encoder.encode(spaced) for encoder in (self._a, self._b)]
        spelt = [np.diff(np.append(0, np.cumsum(size[ids]))[starts]) == wanted
                 for (ids, starts), size in zip(encoded, self._sizes, strict=True)]
        good = spelt[0] & spelt[1]
        counts = [np.where(good, np.diff(starts), 0) for _, starts in encoded]
        groups, links = [b""] * len(texts), [b""] * len(texts)
        if not good.any():
            return *counts, groups, links
        # All good texts in a row cover the same bytes on both sides.
        text, text_ends, group_ends, linked = self._group(*(ids[np.repeat(good, np.diff(starts))] for ids, starts in encoded))
        last = np.searchsorted(group_ends, np.cumsum(wanted[good]))  # last groups of the texts
        packed, start, link = linked.tobytes(), 0, 0
        for row, end, links_end in zip(np.flatnonzero(good).tolist(), text_ends[last].tolist(), ((last + 1) * 8).tolist(), strict=True):
            groups[row], links[row] = text[start:end - 1], packed[link:links_end]
            start, link = end, links_end
        return *counts, groups, links


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) of every row.

    ``groups`` lists the ids that cover the same bytes (``a1,a2|b1;a3|b2``), ``links``
    the pairs of tokens that end together, one for each group, packed as 64-bit numbers.  Special tokens
    written in a text are ordinary text.  A null or empty text, or one that the tokens of
    a side don't spell, has no tokens."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for part in (part for batch in batches for part in by_size(batch, most=BATCH_BYTES)):
            n_a, n_b, groups, links = aligner.align(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.binary()).cast(pa.string()), pa.array(links, pa.binary())],
                                             names=["doc_id", "n_a", "n_b", "groups", "links"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups string, links binary")


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a packed column, and where each row's links begin (with the end of the last)."""
    bounds = np.frombuffer(packed.buffers()[1], dtype=np.int32)[packed.offset:packed.offset + len(packed) + 1] // 8
    links = np.frombuffer(packed.buffers()[2] or b"", dtype=np.int64)
    return links[bounds[0]:bounds[-1]], bounds - bounds[0]


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each pair of ids is linked in the corpus, and whether no other A id is linked more often to its B id.

    Linked tokens end with the same bytes, so there are never more pairs than the two
    vocabularies have bytes, whatever the size of the corpus."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in by_size(batch, text_column=0, most=8 * BATCH_LINKS)):
            links, counts = np.unique(_unpack(part.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], names=["link", "n"])

    total = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    same_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return total.select("link", "n", (F.col("n") == F.max("n").over(same_b)).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links that are the best of their B id) and count_sum (their counts summed) in place of ``links``.

    The counts of all pairs are sent to the tasks; the vocabularies bound their number
    (see ``count_links``)."""
    known = counts.orderBy("link").toArrow()
    links, n, best = (column.to_numpy().astype(np.int64) for column in known.columns)

    @F.arrow_udf("struct<n_links:long,n_best:long,count_sum:long>")
    def rate(packed: pa.Array) -> pa.Array:
        rated = [np.empty((3, 0), dtype=np.int64)]
        for part in by_size(pa.RecordBatch.from_arrays([packed], names=["links"]), text_column=0, most=8 * BATCH_LINKS):
            used, starts = _unpack(part.column(0))
            at = np.searchsorted(links, used)
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[starts]) for values in (best, n)]
            rated.append(np.array([np.diff(starts), *sums], dtype=np.int64))
        return pa.StructArray.from_arrays([pa.array(v) for v in np.hstack(rated)], names=["n_links", "n_best", "count_sum"])

    kept = [c for c in aligned.columns if c != "links"]
    return aligned.select(*kept, rate("links").alias("rated")).select(*kept, "rated.*")
