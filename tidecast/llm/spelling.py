"""Spelling variants: words that differ from a far more frequent word in one letter.

Two words are near if one letter was inserted, deleted or replaced.  Then the start and
the end that they share leave out at most one letter of the longer word.  The edit lies
in one third of that word and the other two thirds are whole, so only words with two
equal thirds are compared.  Words of one such group are held as padded matrices of code
points, one from the start and one from the end, and blocks of pairs are measured at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import whole_text
from tidecast.session import cut_lineage

LETTERS = "a-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
MIN_RATIO = 5  # how much more frequent a word's form must be
MOST_COUNTED = 500_000  # distinct words counted in a worker before they are passed on
GROUP_PART = 1_000  # words of one group that are compared in one task; larger groups are split
PAIRS_AT_ONCE = 500_000


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, with A-Z in lower case, that are long and frequent enough."""
    word = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for text in (text for batch in batches for text in batch.column(0)):
            found.update(word.findall(text.as_py().encode().lower().decode()))  # bytes have A-Z only
            if len(found) >= MOST_COUNTED:
                yield rows()
                found.clear()
        yield rows()

    counted = docs.select(whole_text(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _group_keys(word: Column) -> Column:
    """The groups of a word: for itself as the longer or the shorter of a pair, each choice of two whole thirds."""
    def keys(longer: Column) -> list[Column]:
        one, two = F.floor(longer / 3).cast("int"), F.floor(longer * 2 / 3).cast("int")
        parts = [(F.left(word, two), F.lit("")), (F.left(word, one), F.right(word, longer - two)), (F.lit(""), F.right(word, longer - one))]
        return [F.concat_ws(" ", longer.cast("string"), *part) for part in parts]

    return F.array(*keys(F.length(word)), *keys(F.length(word) + 1))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of code points a word, filled up with zeros; and the words' lengths."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.zeros((len(words), int(sizes.max(initial=1))), dtype=np.uint32)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return letters, sizes


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many letters each pair of rows shares from the start."""
    differ = left != right
    return np.where(differ.any(axis=1), differ.argmax(axis=1), left.shape[1])


def near_pairs(words: list[str], groups: np.ndarray, parts: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs among sorted ``groups`` of different words.

    ``across`` marks groups in which only words of different ``parts`` are compared.  A
    pair that several groups hold is found only in the one named for the third in which
    the words begin to differ."""
    starts, sizes = _code_points(words)
    ends, _ = _code_points([word[::-1] for word in words])
    texts = [group.split(" ") for group in groups.tolist()]
    longer = np.array([int(t[0]) for t in texts], dtype=np.int64)
    kind = np.array([0 if not t[2] else 1 if t[1] else 2 for t in texts], dtype=np.int64)
    _, number = np.unique(groups, return_inverse=True)
    found = [np.empty((2, 0), dtype=np.int64)]
    for step in range(1, len(words)):
        first = np.flatnonzero(number[step:] == number[:-step])
        if not len(first):
            break
        first = first[(np.maximum(sizes[first], sizes[first + step]) == longer[first]) & (~across[first] | (parts[first] != parts[first + step]))]
        for i in np.split(first, range(PAIRS_AT_ONCE, len(first), PAIRS_AT_ONCE)):
            begin, end, size = _shared(starts[i], starts[i + step]), _shared(ends[i], ends[i + step]), longer[i]
            third = np.where(begin >= size * 2 // 3, 0, np.where(begin >= size // 3, 1, 2))
            near = i[(begin + end >= size - 1) & (third == kind[i])]
            found.append(np.stack([near, near + step]))
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words of ``words`` (word, n; each once), from both sides."""
    keyed = cut_lineage(words.select("word", "n", F.explode(_group_keys(F.col("word"))).alias("group")), "word-groups")
    crowded = keyed.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1).select(
        "group", F.ceil(F.col("size") / GROUP_PART).cast("int").alias("n_parts"))
    # A word of a large group meets the words of each of its parts in another task.
    part = F.pmod(F.xxhash64("word"), F.col("n_parts")).cast("int")
    spread = keyed.join(crowded, "group").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
    tasks = spread.select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> pa.RecordBatch:
            low, high = (rows.column(c).to_numpy() for c in ("low", "high"))
            text = [f"{g} {a} {b}" for g, a, b in zip(rows.column("group").to_pylist(), low.tolist(), high.tolist(), strict=True)]
            a, b = near_pairs(rows.column("word").to_pylist(), np.array(text), rows.column("part").to_numpy(), low != high)
            word, n = (rows.column(c).combine_chunks() for c in ("word", "n"))
            both, others = np.concatenate([a, b]), np.concatenate([b, a])
            return pa.RecordBatch.from_arrays([word.take(pa.array(both)), word.take(pa.array(others)), n.take(pa.array(others))], names=["word", "near", "near_n"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = [rows.column(c).to_pylist() for c in ("group", "low", "high")]
            last, end = tuple(k[-1] for k in keys), len(rows)  # the last group may go on in the next batch
            while end and tuple(k[end - 1] for k in keys) == last:
                end -= 1
            if end:
                yield compare(rows.slice(0, end))
            held = rows.slice(end)
        if held is not None and len(held):
            yield compare(held)

    dealt = tasks.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form (columns word, form) end.

    Each round doubles the steps taken.  A form is ``MIN_RATIO`` times as frequent as its
    word, so that there are few rounds and no circles."""
    current = cut_lineage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if current.join(onward, "root", "left_semi").isEmpty():
            return current
        current = cut_lineage(current.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def group_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                   min_ratio: int = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of ``docs``.

    ``form`` is the most frequent near word (of equal ones the first in code-point order)
    if it is ``min_ratio`` times as frequent, else null.  ``root`` is where the steps from
    form to form end, the word itself without a form.  Null texts have no words."""
    words = cut_lineage(count_words(docs, text_col, min_chars, min_count), "words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    joined = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")), "near-words")
    has_form = F.col("near_n") >= min_ratio * F.col("n")
    roots = follow_forms(joined.where(has_form).select("word", F.col("near").alias("form")))
    return joined.join(roots, "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(has_form, F.col("near_n")).alias("form_n"))
