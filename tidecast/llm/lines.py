"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Long enough keys are counted once a document by hash.  Those found in enough
documents are dropped everywhere but in the document with the largest id.  Only
hashes are exploded and shuffled by key; each text moves once, to meet its list of
lines to drop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import free_name, whole_text
from tidecast.session import cut_lineage

MIN_CHARS = 20  # code points of a key
MIN_DOCUMENTS = 3


def line_hash(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of the line's key; none if the key is too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, hashes): for each document that loses lines, the hashes of their keys.

    Each row counts as one document.  Rows without an id count too, but keep their lines."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, hashes = [], []
            for row, text in enumerate(batch.column(1)):
                found = {line_hash(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                owners += [row] * len(found)
                hashes += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(hashes, pa.binary())], names=["doc_id", "hash"])

    lines = cut_lineage(rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, hash binary"), "line-hashes")
    # Saved, so that the join below is planned by its size: sent to all tasks while small, else with the rows of a very common line split.
    common = cut_lineage(lines.groupBy("hash").agg(F.count(F.lit(1)).alias("found_in"), F.max("doc_id").alias("keeper")).where(
        F.col("found_in") >= min_documents).select("hash", "keeper"), "common-lines")
    return lines.join(common, "hash").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                      text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with shared lines removed from the text; the other lines stay in place.

    A null text becomes an empty one.  ``count_col`` names a new column for the number
    of lines removed from the row; repeated rows each have their own."""
    key, hashes, result = (free_name(docs, name) for name in ("dropped_from", "dropped_hashes", "kept_lines"))

    @F.arrow_udf("text string, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, gone in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
            before = after = []
            if gone:
                gone = set(gone)
                before = text.encode().split(b"\n")
                after = [line for line in before if line_hash(line, min_chars) not in gone]
                text = b"\n".join(after).decode()
            kept.append(text)
            counts.append(len(before) - len(after))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], names=["text", "n_dropped"])

    drops = shared_lines(docs, min_chars, min_documents, id_col, text_col).select(F.col("doc_id").alias(key), F.col("hashes").alias(hashes))
    joined = docs.join(drops, F.col(id_col) == F.col(key), "left").withColumn(result, without(whole_text(text_col), F.col(hashes)))
    columns = [F.col(result)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return joined.select(*columns, *([F.col(result)["n_dropped"].alias(count_col)] if count_col else []))
