"""Document fingerprints from closed syncmers.

A k-mer of the text is an anchor when the smallest of its inner s-mers lies at one
of its two ends.  That depends on the k-mer alone, so a passage yields the same
anchors wherever it stands.  A fingerprint lists the anchors with the smallest
hashes in the order in which they occur in the text; two fingerprints are alike as
far as they share anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import hex_digest, whole_text

K = 12  # code points in an anchor
S = 7  # code points in its inner s-mers
SIZE = 64  # anchors in a fingerprint
HEX = 8  # hex digits of an anchor
_CHUNK = 1 << 16  # code points hashed at once, so that the arrays stay in the CPU's cache


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` codes."""
    total = np.zeros(len(codes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += codes[i:i + len(total)]
    return _mix(total)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in code points) and 64-bit hashes of all closed syncmers of ``text``, in text order.

    A text shorter than an anchor is one anchor by itself; an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < K:
        return np.zeros(min(len(codes), 1), dtype=np.int64), _window_hash(codes, len(codes)) if len(codes) else codes
    found, hashes = [], []
    for start in range(0, len(codes) - K + 1, _CHUNK):
        part = codes[start:start + _CHUNK + K - 1]
        inner = _window_hash(part, S)
        n = len(part) - K + 1
        least = inner[:n].copy()
        for i in range(1, K - S):
            np.minimum(least, inner[i:i + n], out=least)
        last = inner[K - S:K - S + n]
        # The smallest s-mer is at the start, or the last one is smaller still.
        at = np.flatnonzero((inner[:n] == least) | (last <= least))
        found.append(at + start)
        hashes.append(_mix(inner[at] * np.uint64(31) + inner[at + K - S]))
    return np.concatenate(found), np.concatenate(hashes)


def fingerprint(text: str, size: int = SIZE) -> str:
    """The ``size`` distinct anchors with the smallest hashes, in order of their first occurrence."""
    positions, hashes = anchors(text)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    _, first = np.unique(short, return_index=True)
    return "".join(f"{v:08x}" for v in short[np.sort(first[:size])].tolist())


def likeness(a: str, b: str, size: int = SIZE) -> float:
    """Share (0 to 1) of the sampled anchors of two texts that both have, in the same order.

    Two empty texts are alike; an empty text is unlike any other."""
    if a == b:
        return 1.0
    left = [a[i:i + HEX] for i in range(0, len(a), HEX)]
    place = {b[i:i + HEX]: i for i in range(0, len(b), HEX)}
    sample = set(sorted(place.keys() | set(left))[:size])
    chain: list[int] = []  # longest run of shared anchors with growing places
    for x in left:
        if x in place and x in sample:
            i = bisect_left(chain, place[x])
            chain[i:i + 1] = [place[x]]
    return len(chain) / max(len(sample), 1)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text is an empty one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def in_order(docs: DataFrame, parts: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (part, context, doc_id, text): each part holds consecutive documents by descending id.

    The first document of a part also ends the part before it, as context, so every
    document has its successor beside it; the very first one ends the last part.
    Part bounds are ids taken from approximate quantiles.  Rows without an id come
    last; equal ids are ordered by text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    cuts = rows.agg(F.max("doc_id"), F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 20 * parts)).first()
    firsts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    known = F.lit(firsts)
    part = F.when(F.col("doc_id").isNull(), F.lit(max(len(firsts), 1) - 1)).otherwise(
        F.size(F.filter(known, lambda first: first >= F.col("doc_id"))) - 1) if firsts else F.lit(0)
    is_first = F.coalesce(F.array_contains(known, F.col("doc_id")), F.lit(False)) if firsts else F.lit(True)
    own = F.struct(F.col("part"), F.lit(False).alias("context"))
    before = F.struct(F.pmod(F.col("part") - 1, F.lit(max(len(firsts), 1))).alias("part"), F.lit(True).alias("context"))
    placed = rows.withColumn("part", part).select(
        F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))).alias("role"), "doc_id", "text")
    return placed.select("role.*", "doc_id", "text").repartitionById(max(len(firsts), 1), "part").sortWithinPartitions(
        "part", "context", F.desc_nulls_last("doc_id"), "text")


def compare_neighbours(docs: DataFrame, parts: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, and their likeness.

    The copy has the last third of its code points replaced by the beginning of the
    next document (descending ids; the last one is followed by the first), which
    shows how far a fingerprint survives an edit.  One row per input row; a null
    text is an empty one.  The texts are shuffled once and streamed in order, one
    document and its successor at a time."""
    rows = in_order(docs, parts, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the document that waits for its successor: part, id, text, fingerprint
        for batch in batches:
            out = []
            for part, context, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if context and (held is None or held[0] != part):
                    continue  # a second row with the id of the first document
                own = fingerprint(text)
                if held is not None and held[0] == part:
                    out.append(_compared(*held[1:], text, own))
                held = None if context else (part, doc_id, text, own)
            yield pa.RecordBatch.from_pylist(out, schema=compared_schema(batch.schema.field("doc_id").type))

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                "fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def compared_schema(id_type: pa.DataType) -> pa.Schema:
    text, number = pa.string(), pa.float64()
    return pa.schema([("doc_id", id_type), ("n_chars", pa.int64()), ("edited_sha256", text), ("fingerprint", text),
                      ("edited_fingerprint", text), ("near_edited", number), ("near_next", number)])


def _compared(doc_id, text: str, own: str, following: str, next_print: str) -> dict:
    taken = len(text) // 3
    edited = text[:len(text) - taken] + following[:taken]
    edited_print = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hex_digest([edited.encode("utf-8", "surrogatepass")]),
            "fingerprint": own, "edited_fingerprint": edited_print,
            "near_edited": likeness(own, edited_print), "near_next": likeness(own, next_print)}
