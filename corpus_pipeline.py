"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data_dir) that returns a DataFrame.  The
result of a stage is written as Parquet and read again as the documents of the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import lines, packing, quality, simhash, toxicity
from tidecast.llm.runs import held_out, tokenizer_file
from tidecast.session import put_package_on_worker_path, scratch_path
from tidecast.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules and those of rejected hosts."""
    return quality.keep_good(docs)


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, as learnt from the labelled ones among ``docs``."""
    put_package_on_worker_path(spark)
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, and count the characters anew."""
    put_package_on_worker_path(spark)
    cleaned = lines.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    put_package_on_worker_path(spark)
    return simhash.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences."""
    put_package_on_worker_path(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality rules", reject_low_quality),
    ("toxicity", reject_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
