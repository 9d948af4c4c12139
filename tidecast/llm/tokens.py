"""Encoding whole texts quickly with a byte-level BPE tokenizer.

The tokenizers split a text before they merge bytes, and never across a step from a
letter to punctuation or from a visible character to white space.  A batch of texts
is therefore cut at such places, its distinct pieces are encoded once, and the ids
are put back in order with array operations.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8_000_000  # text encoded at once; a longer document is encoded alone
MOST_PIECES = 400_000  # remembered pieces in a worker
LONGEST_KEPT = 40  # bytes of a remembered piece


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a text may be cut without changing its tokens, in order.

    A piece may begin with a space or line break after a visible character, or with a
    comma or full stop after a letter or digit.  Where the character before is in
    doubt there is no cut, only a longer piece."""
    at = np.flatnonzero((data == 32) | (data == 10) | (data == 44) | (data == 46))
    at = at[at >= 2]
    this, last, before = data[at], data[at - 1], data[at - 2]
    blank = (this == 32) | (this == 10)
    # Two-byte characters from U+00C0 on hold no white space, those of U+0100 to U+024F only letters.
    visible = (last > 32) & (last < 127) | (last >= 128) & (before >= 0xC3) & (before <= 0xDF)
    lower = last | 32
    word = (last >= 48) & (last <= 57) | (lower >= 97) & (lower <= 122) & (last < 128) | (last >= 128) & (before >= 0xC4) & (before <= 0xC8)
    return at[np.where(blank, visible, word)]


class BatchEncoder:
    """Encodes Arrow arrays of texts; ``encode_piece`` gives the token ids of one piece.

    ``cuts`` finds the places in UTF-8 bytes where a text may be cut into pieces;
    ``most_pieces`` says how many pieces are remembered."""

    def __init__(self, encode_piece: Callable[[str], list[int]], cuts: Callable[[np.ndarray], np.ndarray] = piece_starts,
                 most_pieces: int = MOST_PIECES):
        self._encode_piece = encode_piece
        self._cuts = cuts
        self._most_pieces = most_pieces
        self._known: dict[bytes, bytes] = {}

    def _ids(self, piece: bytes) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            ids = array("I", self._encode_piece(piece.decode())).tobytes()
            if len(piece) <= LONGEST_KEPT:
                if len(self._known) >= self._most_pieces:
                    self._known.clear()
                self._known[piece] = ids
        return ids

    def _encode_distinct(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        distinct = list(map(self._ids, pieces))
        return np.frombuffer(b"".join(distinct), dtype=np.uint32), np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (with the end of the last)."""
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
        if bounds[0] == bounds[-1]:
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = np.sort(np.concatenate([self._cuts(data), bounds]))
        starts = starts[np.diff(starts, prepend=-1) > 0]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        source, sizes = self._encode_distinct(pieces.dictionary.to_numpy(zero_copy_only=False))
        order = pieces.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        ids = source[np.repeat((np.cumsum(sizes) - sizes)[order] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]


def by_size(batch: pa.RecordBatch, text_column: int = 1, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``most`` bytes of text each, or one row."""
    sizes = pc.binary_length(batch.column(text_column)).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


def byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte: its Latin-1 character if that is
    printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


@cache
def library_encoder(definition: str, most_pieces: int = MOST_PIECES) -> BatchEncoder:
    """Encoder for a tokenizer definition (JSON text) of the tokenizers library.

    A worker makes it once.  Special tokens written in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    merge, letters = tokenizer.model.tokenize, byte_letters()

    def encode(piece: str) -> list[int]:
        if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():  # a single word needs no splitting
            return [token.id for token in merge(piece.encode().decode("latin-1").translate(letters))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return BatchEncoder(encode, most_pieces=most_pieces)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document of ``BatchEncoder.encode``'s result."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
