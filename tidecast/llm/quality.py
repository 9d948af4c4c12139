"""Quality rules judged per document and per host.

Every document is measured and held against text rules.  The share of a host's
documents that fail is an uncertain figure for small hosts, so it is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves
(empirical Bayes).  A host whose shrunk rate is too high is rejected with all its
documents; the others lose only the documents that fail the base rules.

All work is in DataFrame expressions.  Host totals are summed before the shuffle,
so a host with a third of all documents costs no more than a small one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import free_name, let, whole_text
from tidecast.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 5  # words in a repeated passage


@dataclass(frozen=True)
class Rules:
    """Limits of the text rules.

    The base rules reject a document by themselves.  The others are too weak for
    that and only count against the document's host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    word_length: tuple[float, float] = (2.0, 20.0)
    max_host_rate: float = 0.5


@dataclass(frozen=True)
class Prior:
    """Beta prior of a host's failure rate: ``rate`` weighs as much as ``strength`` documents."""

    rate: float
    strength: float


def host_of(source: Column) -> Column:
    """The lower-case host of a URL; any other source name is its own host.  Null stays null."""
    return F.lower(F.regexp_extract(F.trim(source), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of five that occurs at least twice.

    Windows are compared by a 64-bit hash.  Only texts with a repeated window are
    sorted, which keeps the work linear for the others and n log n for these."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n).cast("long")

    def starts_of_repeats(ordered: Column) -> Column:
        return F.sort_array(F.filter(F.transform(ordered, lambda w, i: F.when(
            (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]), w["p"])), lambda p: p.isNotNull()))

    def among(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(ordered, lambda o: let(starts_of_repeats(o), covered)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, among))


def base_failure(n_words: Column, n_repeat_words: Column, rules: Rules) -> Column:
    return (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeat_percent * n_words)


def measure(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text",
            host_col: str = "source") -> DataFrame:
    """One row per document: its id, host, text measures and rule failures.

    A null text counts as an empty one: it has no words and fails.  Each row is
    measured by itself, so repeated rows and null ids give one row each."""
    text = whole_text(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    facts = let(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    measured = docs.select(
        F.col(id_col).alias("doc_id"), host_of(F.col(host_col)).alias("host"), facts.alias("facts"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        let(lines, lambda line: F.struct(F.size(line).cast("long").alias("n"), (F.size(line) - F.size(F.array_distinct(line)))
                                         .cast("long").alias("dup"))).alias("lines"))
    low, high = rules.word_length
    n_words = F.col("facts.n_words")
    base = base_failure(n_words, F.col("facts.n_repeat_words"), rules)
    weak = ((F.col("n_symbols") > rules.max_symbols_per_word * n_words)
            | (F.col("lines.dup") > rules.max_dup_line_share * F.col("lines.n"))
            | ~F.col("word_chars").between(low * n_words, high * n_words))
    return measured.select(
        "doc_id", "host", n_words.alias("n_words"), "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"),
        F.col("facts.n_repeat_words").alias("n_repeat_words"), base.alias("base_failed"), (base | weak).alias("any_failed"))


def host_totals(measured: DataFrame) -> DataFrame:
    """Documents and failures of each host; documents without a host are left out.

    The totals are saved once: the prior and the verdicts both read them."""
    return cut_lineage(measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("any_failed").cast("long")).alias("n_failed")), "host-totals")


def fit_prior(hosts: DataFrame) -> Prior:
    """Fit the beta prior to the hosts' rates by moments.

    The spread of rates beyond what chance gives decides how much a host's own
    figure counts.  Without any such spread (or with fewer than two hosts) the
    prior is as strong as an average host.  Three sums come back to the caller."""
    mean = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.avg("n_docs"), F.count(F.lit(1))).first()
    if not mean[2]:
        return Prior(0.0, 1.0)
    rate, average_size, n = float(mean[0]), float(mean[1]), mean[2]
    noise = rate * (1 - rate)
    spread = hosts.agg(F.avg(F.pow(F.col("n_failed") / F.col("n_docs") - rate, 2) - noise / F.col("n_docs"))).first()[0]
    if n < 2 or noise == 0 or spread <= 0:
        return Prior(rate, average_size)
    return Prior(rate, min(max(noise / spread - 1, 1.0), average_size))


def judge_hosts(hosts: DataFrame, rules: Rules = Rules(), prior: Prior | None = None) -> DataFrame:
    """``hosts`` with the shrunk failure rate and the verdict."""
    prior = prior or fit_prior(hosts)
    rate = (F.col("n_failed") + prior.rate * prior.strength) / (F.col("n_docs") + prior.strength)
    return hosts.withColumn("failure_rate", rate).withColumn("rejected", F.col("failure_rate") > rules.max_host_rate)


def judge_documents(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join the hosts' verdicts back: kept is false for failures of the base rules and for rejected hosts.

    A document without a host is judged by the base rules alone."""
    verdicts = hosts.select("host", "failure_rate", "rejected")
    return measured.join(verdicts, "host", "left").select(
        *[F.col(c) for c in measured.columns], F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & ~F.coalesce(F.col("rejected"), F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The texts are read twice (host totals, then the filter) and never shuffled
    unless the rejected hosts are too many to send to every task."""
    hosts = judge_hosts(host_totals(measure(docs, rules, text_col, text_col, host_col)), rules)
    key = free_name(docs, "host")
    bad = hosts.where("rejected").select(F.col("host").alias(key))
    words = F.regexp_extract_all(whole_text(text_col), F.lit(WORD), 0)
    failed = let(words, lambda w: base_failure(F.size(w), repeated_words(w), rules))
    return docs.where(~failed).withColumn(key, host_of(F.col(host_col))).join(bad, key, "left_anti").select(*docs.columns)
