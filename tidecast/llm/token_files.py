"""Token ids of a corpus in packed binary files.

One file (shard) holds the documents of one range of ids, in ascending order.  A file
is a row of sections; each has a header of seven 64-bit numbers (a format mark and the
lengths of what follows), the documents' ids with a null mask, their token counts,
where each block of packed tokens begins, the packed words and the escaped values
(see ``simple8b``).  Files go through the file system that their address names.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm import simple8b
from tidecast.llm.columns import whole_text
from tidecast.llm.tokens import by_size, library_encoder, with_end
from tidecast.session import cut_lineage

MARK = int.from_bytes(b"tokens8b", "little")
MANIFEST = "shard long, path string, n_docs long, n_tokens long"


def section(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> bytes:
    """One section of a file; ``starts`` says where each document's ids begin and where the last one's end."""
    words, blocks, escapes = simple8b.pack(ids)
    missing = np.asarray(doc_ids.is_null()).astype(np.int64)
    parts = [doc_ids.fill_null(0).to_numpy(), missing, np.diff(starts), blocks, words, escapes]
    header = np.array([MARK, *map(len, parts)], dtype="<u8")
    return b"".join([header.tobytes(), *(part.astype("<u8").tobytes() for part in parts)])


def sections(stream) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The sections of an open file as (document ids, token ids, starts)."""
    while header := stream.read(56):
        mark, *lengths = np.frombuffer(header, dtype="<u8").tolist()
        if mark != MARK:
            raise ValueError("not a token file")
        doc_ids, missing, counts, _, words, escapes = (np.frombuffer(stream.read(8 * n), dtype="<u8") for n in lengths)
        yield (pa.array(doc_ids.view(np.int64), mask=missing.astype(bool)), simple8b.unpack(words, escapes).astype(np.uint32),
               np.append(0, np.cumsum(counts.astype(np.int64))))


def write_tokens(docs: DataFrame, definition: str, folder: str, shards: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write the files and return their manifest (shard, path, n_docs, n_tokens).

    Documents are encoded whole with the tokenizer definition and closed with
    ``end_id``.  A null text is an empty one; rows without an id come first.  A file
    appears under its name only when complete, so a repeated task does no harm.
    ``folder`` must be one that all executors and readers share."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = library_encoder(definition), TaskContext.get().partitionId()
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, attempt = (posixpath.join(root, f"{name}.tokens") for name in (f"shard-{shard:06d}", f"_{uuid.uuid4().hex}"))
        n_docs = n_tokens = 0
        with files.open_output_stream(attempt) as out:
            for part in (part for batch in batches for part in by_size(batch)):
                ids, starts = with_end(*encoder.encode(part.column(1)), end_id)
                out.write(section(part.column(0), ids, starts))
                n_docs, n_tokens = n_docs + len(part), n_tokens + len(ids)
        files.move(attempt, path)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": posixpath.join(folder, posixpath.basename(path)), "n_docs": n_docs, "n_tokens": n_tokens}])

    return cut_lineage(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, tokens) of every document, read back from the files.

    ``start`` counts the tokens of all documents before it; ``tokens`` are unsigned
    32-bit little-endian numbers."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).where("n_docs > 0")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            source, path = pa.fs.FileSystem.from_uri(address)
            with source.open_input_stream(path) as stream:
                for doc_ids, ids, starts in sections(stream):
                    tokens = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[:-1] + start), tokens], names=["doc_id", "start", "tokens"])
                    start += len(ids)

    spread = max(manifest.sparkSession.sparkContext.defaultParallelism, 1)
    return files.select("path", "start", "shard").repartitionByRange(spread, "shard").select("path", "start").mapInArrow(
        run, "doc_id long, start long, tokens binary")
