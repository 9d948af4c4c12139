"""Toxic passages by maximum-scoring segments.

Labelled documents give every word the log-odds of standing in a toxic one.  A beta
prior (a Dirichlet prior over two classes) pulls rare words towards the rate of words
with the same beginning, and those towards the rate of all documents.  Each word's
score is its log-odds less its uncertainty and a constant, so that ordinary text
scores below zero.  One
pass over a text finds all its maximal segments of high total score.  How often
chance would give such a segment in a text of that length follows an extreme-value
law fitted to clean documents, and a logistic curve turns that figure into the
probability that the document is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, lgamma, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.columns import whole_text

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7)  # characters of a word's beginnings
PRIOR = 4.0  # documents that a prior weighs
CAUTION = 1.5  # standard errors taken off a word's log-odds
STEP_DOWN = 0.7  # taken off every word's log-odds
MAX_LABELLED = 20_000  # documents of each class to learn from, unless told otherwise
USUAL_ABOVE = 0.8  # share of clean documents below those that show how fast high scores thin out
MIN_DOCUMENTS = 2  # labelled documents a word or beginning must be in
EXPECTED = 0.01  # a passage is significant if chance gives fewer such ones in a text


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def names_of(word: str) -> list[str]:
    """The beginnings of a word, marked with a star, and the word itself."""
    return [*(f"{word[:n]}*" for n in STEMS if n < len(word)), word]


def maximal_segments(scores: Iterable[tuple[int, float]], step_down: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), by Ruzzo and Tompa's linear-time method.

    ``scores`` are the positions with a positive score, in order; all others cost ``step_down``."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before it, total after it, nearest that starts lower
    total, last = 0.0, -1
    for at, score in scores:
        total -= step_down * (at - last - 1)
        last = at
        first, before = at, total
        total += score
        # Join with the nearest segment that starts lower, unless that one already ends higher.
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, before, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in found]


@dataclass
class Model:
    """Word counts of the labelled documents and the fitted curves."""

    documents: tuple[int, int] = (0, 0)  # labelled documents: clean, toxic
    counts: dict[str, tuple[int, int]] = field(default_factory=dict)  # documents with a word (or "beginning*"): clean, toxic
    decay: float = 1.0  # of the extreme-value law
    scale: float = 1.0
    slope: float = 0.0  # of the logistic curve over the surprise
    intercept: float = -10.0

    def word_score(self, word: str, own_label: int | None = None) -> float:
        """Log-odds of a word, less the step down.  ``own_label``: the class of the labelled document the word is
        read in, which is then left out of the counts."""
        clean, toxic = self.documents
        base = toxic / max(clean + toxic, 1)
        if not 0 < base < 1:
            return -STEP_DOWN
        rate, error = base, 0.0
        for name in names_of(word):
            clean, toxic = self.counts.get(name, (0, 0))
            if own_label is not None and clean + toxic:
                clean, toxic = clean - (own_label == 0), toxic - (own_label == 1)
            if clean + toxic:
                toxic, clean = toxic + PRIOR * rate, clean + PRIOR * (1 - rate)
                rate, error = toxic / (clean + toxic), sqrt(1 / toxic + 1 / clean)
        return log(rate / (1 - rate)) - log(base / (1 - base)) - CAUTION * min(error, 1.0) - STEP_DOWN

    def expected(self, score: float, n_words: int) -> float:
        """How many segments of at least ``score`` chance gives in clean text of ``n_words``."""
        return self.scale * max(n_words, 1) * exp(-self.decay * score)

    def surprise(self, scores: list[float], n_words: int) -> float:
        """How surprising a clean text's segment scores are together, on a log scale.

        Several passages that are weak alone can be telling together: for each number of
        best segments the sum of their normalised scores has a known law (Karlin and
        Altschul, 1993), and the most surprising number counts."""
        floor = log(self.scale * max(n_words, 1))
        total = most = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.decay * score - floor
            if total <= 0:
                break
            most = max(most, total - (r - 1) * log(total) + lgamma(r + 1) + lgamma(r) - r * log(2))
        return log1p(most)

    def probability(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Probability that a text with these segments is toxic."""
        surprise = self.surprise([s for *_, s in segments], n_words)
        return 1 / (1 + exp(-min(max(self.intercept + self.slope * surprise, -700), 700)))


class _Scores(dict):
    """Positive word scores, worked out once a worker task; other words have zero."""

    def __init__(self, model: Model, own_label: int | None = None):
        super().__init__()
        self._model, self._own_label = model, own_label

    def __missing__(self, word: str) -> float:
        score = max(self._model.word_score(word, self._own_label), 0.0)
        if len(self) < 1_000_000:
            self[word] = score
        return score


def _segments(words: list[str], scores: _Scores) -> list[tuple[int, int, float]]:
    """The text's maximal segments.  Every occurrence of a word counts, so that a repeated passage is found each time."""
    return maximal_segments([(i, score) for i, score in enumerate(map(scores.__getitem__, words)) if score], STEP_DOWN)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from labelled documents; ``labels`` has doc_id and toxic (0 or 1).

    At most ``max_labelled`` documents of each class are used, chosen by a hash of their
    ids; that bounds the word counts and the scores that come back here.  Without documents of both classes every text is clean."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for c in (0, 1)]
    sample = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text")

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"", *(name for word in {*words_of(t.as_py())} for name in names_of(word))} for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [*map(len, found)]))),
                pa.array([name for each in found for name in each], pa.string())], names=["toxic", "name"])

    counts = sample.mapInArrow(names, "toxic int, name string").groupBy("name").agg(
        F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).where(
        (F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS) | (F.col("name") == ""))
    # Names of clean documents alone speak against a toxic beginning; without one they change no score.
    start = F.substring("name", 1, STEMS[0])
    start_toxic = F.max(F.when(F.col("name") == F.concat(start, F.lit("*")), F.col("toxic"))).over(Window.partitionBy(start))
    counts = counts.withColumn("start_toxic", start_toxic).where(
        (F.col("toxic") > 0) | (F.col("start_toxic") > 0) & (F.length("name") > STEMS[0]) | (F.col("name") == "")).drop("start_toxic")
    table = {name: (clean, toxic) for name, clean, toxic in counts.toArrow().to_pandas().itertuples(index=False)}
    model = Model(documents=table.pop("", (0, 0)), counts=table)
    if not all(model.documents):
        return Model()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [_Scores(model, label) for label in (0, 1)]
        for batch in batches:
            texts = [*map(words_of, batch.column(1).to_pylist())]
            labels = batch.column(0).to_pylist()
            segments = [[s for *_, s in _segments(words, scores[label])] for label, words in zip(labels, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int64()), pa.array(map(len, texts), pa.int64()),
                                              pa.array(segments, pa.list_(pa.float64()))], names=["toxic", "n_words", "scores"])

    seen = sample.mapInArrow(scan, "toxic long, n_words long, scores array<double>").toPandas()
    totals = known.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    _calibrate(model, seen["toxic"].to_numpy(), seen["n_words"].to_numpy(), [list(s) for s in seen["scores"]], totals)
    return model


def _calibrate(model: Model, toxic: np.ndarray, n_words: np.ndarray, scores: list[list[float]], totals: tuple[int, int]) -> None:
    """Fit the extreme-value law to the clean documents and the logistic curve to all.

    Each document was scanned without its own label.  Classes weigh as much as they do
    among all labels."""
    clean = toxic == 0
    # The law's decay solves sum(p * exp(decay * score)) = 1 over the words of clean text.
    word_scores = np.array([model.word_score(w) for w in model.counts if not w.endswith("*")] or [-STEP_DOWN])
    seen_in = np.array([c for w, (c, _) in model.counts.items() if not w.endswith("*")] or [0])
    share = seen_in / max(n_words[clean].sum(), seen_in.sum(), 1)
    low, high = 0.05, 5.0
    for _ in range(40):
        middle = (low + high) / 2
        total = share @ np.exp(middle * word_scores) + (1 - share.sum()) * exp(-middle * STEP_DOWN)
        low, high = (middle, high) if total < 1 else (low, middle)
    best = np.array([max(s, default=0.0) for s in scores])
    # Clean texts repeat their words, so high scores thin out more slowly than the equation says.
    # The highest of the clean documents show how fast; their median leaves out wrongly labelled ones.
    above = best[clean] - np.quantile(best[clean], USUAL_ABOVE)
    above = above[above > 0]
    usual = float(np.median(above)) / log(2) if len(above) else 0.0
    model.decay = min(low, (len(above) + PRIOR) / (len(above) * usual + PRIOR / low))
    # The law's scale is set where it matters, at the highest twentieth of clean documents.
    high = np.quantile(model.decay * best[clean] - np.log(np.maximum(n_words[clean], 1)), 0.95)
    model.scale = exp(float(high) + log(-log(0.95)))
    x = np.array([model.surprise(s, n) for s, n in zip(scores, n_words.tolist(), strict=True)])
    weights, curve = np.where(clean, totals[0] / clean.sum(), totals[1] / (~clean).sum()), np.zeros(2)
    weights = weights / weights.mean()
    design = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(100):  # Newton steps with a slight pull to zero, which keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        gradient = design.T @ (weights * (toxic - p)) - 0.01 * curve
        hessian = (design * (weights * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        curve += step / max(1.0, np.abs(step).max())
    model.intercept, model.slope = float(curve[0]), float(max(curve[1], 0.0))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, passages) of every row; ``score`` is the probability that the text is toxic.

    ``passages`` are the significant segments: first and last word (from 0), text from
    the first to the last word, and how many such segments chance would give.  A null
    text is an empty one, which has no segment."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("text", pa.string()), ("expected", pa.float64())])

    def passages(text: str, segments: list[tuple[int, int, float]], n_words: int) -> list[dict]:
        significant = [(first, last, e) for first, last, s in segments if (e := model.expected(s, n_words)) < EXPECTED]
        if not significant:
            return []
        lower = text.lower()
        source = text if len(lower) == len(text) else lower  # a few capitals grow in lower case
        places = [m.span() for m in WORD.finditer(lower)]
        return [{"first_word": a, "last_word": b, "text": source[places[a][0]:places[b][1]], "expected": e} for a, b, e in significant]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model)
        for batch in batches:
            probability, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                segments = _segments(words, scores)
                probability.append(model.probability(segments, len(words)))
                found.append(passages(text.as_py(), segments, len(words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability, pa.float64()), pa.array(found, pa.list_(passage))],
                                             names=["doc_id", "score", "passages"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, "
                                "passages array<struct<first_word:long,last_word:long,text:string,expected:double>>")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text is toxic; other rows and all columns stay as they are."""
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        scores = _Scores(model)
        return pa.array([model.probability(_segments(words, scores), len(words)) < threshold
                         for words in map(words_of, texts.to_pylist())], pa.bool_())

    return docs.where(clean(whole_text(text_col)))
