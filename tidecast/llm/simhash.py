"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles.  Two documents are linked when their fingerprints differ in at
most two bits.  To find such pairs without comparing all, the 64 bits are cut into
three segments: two errors leave at least one segment whole, and the segment after
it has at most two errors, so its Golay keys (see ``golay``) meet.  Fingerprints
that share a whole segment and a key of the next one are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import golay
from tidecast.llm.columns import free_name, whole_text
from tidecast.llm.components import connected_components
from tidecast.session import cut_lineage

SHINGLE = 3  # words
MAX_BITS = 2  # differing bits of linked fingerprints; the Golay keys reach no further
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
COMPARED_AT_ONCE = 256  # fingerprints of one key that are compared with each other directly

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of ``text``: words split at ASCII white space, A-Z in lower case.

    Repeated shingles count each time.  A text with fewer words than a shingle is
    one shingle; one without words has fingerprint zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle)), strict=True)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    seen = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (seen @ _BYTE_BITS).ravel() > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; a null text is an empty one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bucket_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, 18 a row: for each segment its bits with the next one's Golay keys."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    return np.concatenate([(np.int64(i) << 34 | parts[i] << 12)[:, None] | golay.keys(parts[(i + 1) % 3]) for i in range(3)], axis=1)


def _key_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys = np.sort(bucket_keys(prints.view(np.uint64)), axis=1)
        new = np.diff(keys, axis=1, prepend=-1) != 0
        yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(np.repeat(prints, new.sum(axis=1)))], names=["key", "fingerprint"])


def _smallest_linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the smallest one that links within ``max_bits`` lead to."""
    linked = np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits
    root = np.arange(len(members))
    while True:
        lower = np.where(linked, root, len(members)).min(axis=1)
        if (lower == root).all():
            return members[root]
        root = lower


def _compare(max_bits: int):
    """Turn rows (key, fingerprint), sorted, into links (a, b).

    Fingerprints of a key that too many share come back as rows without a partner.
    One key's rows are held at a time, and no more than can be compared at once."""
    def links(keys: np.ndarray, prints: np.ndarray, crowded: int) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        pairs = [np.empty((2, 0), dtype=np.int64)]
        alone = [np.empty(0, dtype=np.int64)]
        shared = (sizes > 1) | (keys[starts] == crowded)
        for start, size in zip(starts[shared].tolist(), sizes[shared].tolist(), strict=True):
            members = prints[start:start + size]
            if size > COMPARED_AT_ONCE or keys[start] == crowded:
                alone.append(members)
            else:
                root = _smallest_linked(members.view(np.uint64), max_bits).view(np.int64)
                pairs.append(np.stack([members, root])[:, root != members])
        a, b = np.concatenate(pairs, axis=1)
        single = np.concatenate(alone)
        missing = np.arange(len(a) + len(single)) >= len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a, single])), pa.array(np.concatenate([b, single]), mask=missing)], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.empty(0, dtype=np.int64)
        crowded = -1
        for batch in batches:
            keys, prints = (np.concatenate([held, new.to_numpy(zero_copy_only=False)])
                            for held, new in zip((keys, prints), batch.columns, strict=True))
            if not len(keys):
                continue
            end = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if len(keys) - end > COMPARED_AT_ONCE:
                yield links(keys, prints, crowded)
                crowded, end = int(keys[-1]), len(keys)
            else:
                yield links(keys[:end], prints[:end], crowded)
            keys, prints = keys[end:], prints[end:]
        yield links(keys, prints, crowded)

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column fingerprint) within ``max_bits``, at most 2.

    Each key's fingerprints are compared directly while they are few.  A key shared by
    many (a large group of near copies) is handled exactly without comparing all pairs.
    Within one bit, the possible neighbours of each fingerprint are looked up.  Two
    fingerprints within two bits have a neighbour at one bit in common, so each is
    linked to the smallest fingerprint around each of its neighbours."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keyed = prints.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
    found = cut_lineage(keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(_compare(max_bits), "a long, b long"), "fingerprint-links")
    direct = found.where("b is not null")
    if max_bits == 0 or found.where("b is null").isEmpty():
        return direct
    crowded = found.where("b is null").select("a").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    around = crowded.select("a", F.explode(F.transform(flips, lambda f: F.col("a").bitwiseXOR(f))).alias("middle"))
    if max_bits == 1:
        return direct.unionByName(around.join(crowded.select(F.col("a").alias("middle")), "middle", "left_semi").where("a <> middle").select(
            "a", F.col("middle").alias("b")))
    smallest = around.groupBy("middle").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b <> top").select("middle", "b")
    return direct.unionByName(around.join(smallest, "middle").where("a <> b").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every row.

    component_id is the smallest doc_id that links lead to, the row's own included.
    Equal fingerprints are one node, so groups of exact copies cost nothing more.
    Rows without an id take part but give no component its id; a component without
    any id has none.  Repeated rows get the same answer."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    joined = nodes.join(roots, "fingerprint")
    firsts = joined.groupBy("root").agg(F.min("first").alias("group_first"))
    moved = joined.join(firsts, "root").select("fingerprint", "group_first")
    # Saved, so that the join with the documents can split the rows of a very common fingerprint.
    labels = cut_lineage(nodes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near copies: of each group the row with the smallest id stays.

    Rows that share that smallest id all stay, as do rows without an id: neither can be
    told apart by id."""
    key = free_name(docs, "removed_id")
    removed = near_duplicates(docs, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(removed, F.col(id_col) == F.col(key), "left_anti")
