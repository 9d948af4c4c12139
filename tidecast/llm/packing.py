"""Packing documents into training sequences of bounded length.

The documents' tokens form one stream, in the order of the table.  Dynamic
programming chooses where to cut it: a cut between documents is free, one after a
sentence costs a little, one inside a sentence more, and so does each padded
position.  A sequence whose length is a power of two needs no padding.  The best
start for a padded window is the front of a monotone queue, so the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import whole_text
from tidecast.llm.tokens import by_size, library_encoder, with_end

LENGTH = 1024  # tokens in a sequence
SENTENCE_CUT, WORD_CUT = 1, 16  # what a cut costs, in padded positions
STRIDE = 256  # a sentence may be cut at multiples of this place in the stream


@cache
def sentence_ends(definition: str) -> np.ndarray:
    """Mask over the vocabulary: tokens that end in a full stop, another end mark or a line break."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return np.array([token.endswith((".", "!", "?", "Ċ")) for token in tokens])  # U+010A stands for the line break


def cut_stream(total: int, document_ends: np.ndarray, sentence_ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cuts, from 0 to ``total``, that cost least; no two are further apart than ``length``."""
    cost_at = np.full(total + 1, -1, dtype=np.int8)
    cost_at[:: min(STRIDE, length)] = WORD_CUT
    cost_at[max(total - length, 0):] = WORD_CUT  # the rest may be cut anywhere, into powers of two
    cost_at[sentence_ends] = SENTENCE_CUT
    cost_at[document_ends] = cost_at[[0, total]] = 0
    places = np.flatnonzero(cost_at >= 0)
    number = np.full(total + 1, -1, dtype=np.int64)
    number[places] = np.arange(len(places))
    # For each place, the places a power of two before it.
    later, earlier = [], []
    size = 1
    while size <= length:
        found = number[places[places >= size] - size]
        later.append(np.flatnonzero(places >= size)[found >= 0])
        earlier.append(found[found >= 0])
        size *= 2
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    order = np.argsort(later, kind="stable")
    exact = earlier[order].tolist()
    exact_from = np.searchsorted(later[order], np.arange(len(places) + 1)).tolist()

    at, penalty = places.tolist(), cost_at[places].tolist()
    cost, came_from = [0], [0]
    queue = deque([(0, 0, 0)])  # cost plus place, place, number; smallest first
    for i in range(1, len(at)):
        here = at[i]
        while queue[0][1] < here - length:
            queue.popleft()
        low, _, best = queue[0]
        low += length - here
        for j in exact[exact_from[i]:exact_from[i + 1]]:
            if cost[j] < low:
                low, best = cost[j], j
        low += penalty[i]
        cost.append(low)
        came_from.append(best)
        low += here
        while queue and queue[-1][0] >= low:
            queue.pop()
        queue.append((low, here, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return places[cuts[::-1]]


def pack_documents(docs: DataFrame, definition: str, length: int = LENGTH, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a sequence.

    Columns: doc_id, start (the document's tokens before the piece), length, tokens
    (unsigned 32-bit little-endian), doc_tokens (with the end id), sequence_id and
    offset (place in the sequence).  Every token is in exactly one piece.  A null text
    is an empty one: its end id alone is packed.  Nothing is shuffled; each task packs
    the rows it reads, in their order, and sequences do not reach across tasks."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends_sentence = library_encoder(definition), sentence_ends(definition)
        next_id = TaskContext.get().partitionId() << 33
        for part in (part for batch in batches for part in by_size(batch)):
            ids, starts = with_end(*encoder.encode(part.column(1)), end_id)
            cuts = cut_stream(len(ids), starts, np.flatnonzero(ends_sentence[ids]) + 1, length)
            edges = np.sort(np.concatenate([starts, cuts]))
            edges = edges[np.diff(edges, prepend=-1) > 0]
            begin = edges[:-1]
            doc = np.searchsorted(starts, begin, side="right") - 1
            sequence = np.searchsorted(cuts, begin, side="right") - 1
            tokens = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(doc)), pa.array(begin - starts[doc]), pa.array(np.diff(edges)), tokens,
                pa.array(np.diff(starts)[doc]), pa.array(sequence + next_id), pa.array(begin - cuts[sequence]),
            ], names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            next_id += len(cuts) - 1

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, length long, tokens binary, "
                                "doc_tokens long, sequence_id long, offset long")
