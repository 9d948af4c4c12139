"""Jobs over the tables of a text corpus: one function per operator, taking (spark, data_dir).

``data_dir`` holds ``documents.parquet`` and the other tables.  Each job runs its
operator over the whole table with production settings.  Tokenizer files are read
from ``tokenizer_dir`` (by default the folder in the environment variable TOKENIZER_DIR).
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import alignment, bpe, chat, licenses, lines, packing, private_data, quality, simhash, syncmers, token_files, toxicity
from tidecast.session import cut_lineage, put_package_on_worker_path, scratch_path
from tidecast.sources.tables import read_table

LEARN_SHARE = 5  # one document in five is held out from learning


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    put_package_on_worker_path(spark)
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A tokenizer file's content, read once by the caller and sent to the tasks."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.crc32(doc_id.cast("string")) % LEARN_SHARE == 0


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of every document, by the base rules and its host."""
    measured = cut_lineage(quality.measure(_documents(spark, data_dir)), "quality-measures")
    return quality.judge_documents(measured, quality.judge_hosts(quality.host_totals(measured))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited copy, and how alike they are."""
    return syncmers.compare_neighbours(_documents(spark, data_dir), shuffle_partitions(spark))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its group of near copies."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.check_round_trip(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def clean_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found and dropped in every document, and a digest of what stays."""
    docs = _documents(spark, data_dir).select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    return lines.drop_shared_lines(docs, count_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from labels that are not held out, and its toxic passages."""
    docs = _documents(spark, data_dir)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def write_and_read_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token files in the shared scratch folder, and check them by reading them back."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    folder = scratch_path(spark, f"token-files-{uuid.uuid4().hex}")
    manifest = token_files.write_tokens(_documents(spark, data_dir), definition, folder, shuffle_partitions(spark))
    return token_files.read_tokens(manifest).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def format_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue as training text from the view of each participant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.find_licenses(_documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents and their places in training sequences of at most 1,024 tokens."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return packing.pack_documents(_documents(spark, data_dir), definition).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode(), tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    groups = F.col("groups")
    aligned = cut_lineage(alignment.align_documents(_documents(spark, data_dir), *files).select(
        "doc_id", "n_a", "n_b", F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "links"), "aligned-tokens")
    # Every group ends with one link, so their numbers are the same.
    return alignment.rate_links(aligned, alignment.count_links(aligned)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much the rules find of each kind, and all spans with those that the network adds."""
    docs = _documents(spark, data_dir)
    found = private_data.find_private_data(docs, private_data.fit(docs))
    by_rule = F.filter("spans", lambda s: s["by_rule"])

    def number(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(number, private_data.KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
