"""A document classifier that two views teach each other (co-training).

One view sees the words and signs of the text, the other only the page around
it: source, language, size, layout.  Each is trained on labelled documents,
then both judge all unlabelled ones; what either is sure of becomes training
data for both.  After some rounds the views are calibrated together on
held-out labels, and the result scores every document.

The unlabelled documents may be the whole corpus, so a round reads them once:
each partition goes through its documents in small steps, starting from what the
labels taught, and the partitions' weights are averaged.  A view may be sure and yet
wrong about what it can't see, so held-out labels tell when a view counts as sure
and how far it follows the lessons.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.common import restored, rows_of, saved, table

VIEWS = ("content", "page")
#: Features of the two views.
CONTENT_BITS, PAGE_BITS = 15, 10
#: What Python workers get of a view's sparse vectors.  The values of the content are all 1, and most of its size.
SENT = {"content": ["indices"], "page": ["indices", "values"]}
#: Partitions of the training rows: they are few, and every step of a fit visits each partition.
#: The sums of up to four partitions are added up without a shuffle.
PARTS = 4
#: Documents per step through a partition, and the size of a step.
STEP, RATE = 64, 0.05
#: Shares of the way from the labels' weights to the lessons' weights among which held-out labels decide.
WAYS = (0, 0.1, 0.25, 0.5, 1)
#: Weights are averaged in pieces of this many.
PIECE = 1024


def _share(part: str, size: Column) -> Column:
    """Share of the characters that a pattern of unwanted others leaves."""
    return F.char_length(F.regexp_replace("text", part, "")) / size


def with_views(docs: DataFrame) -> DataFrame:
    """``docs`` with a feature vector per view; null text counts as empty."""
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    size, tokens = F.greatest(F.lit(1), F.char_length("text")), F.greatest(F.lit(1), F.size("_tokens"))
    measured = whole.withColumn("_tokens", F.regexp_extract_all("text", F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))).withColumns({
        "_size": F.log(size), "_line": F.log(size / F.size(F.split("text", "\n"))),
        "_word": F.char_length("text") / tokens,
        "_upper": _share(r"[^\p{Lu}]+", size), "_signs": _share(r"[\p{L}\s]+", size),
        "_fresh": F.size(F.array_distinct("_tokens")) / tokens})
    numbers = ["_size", "_line", "_word", "_upper", "_signs", "_fresh"]
    page = FeatureHasher(inputCols=["source", "lang", *numbers], outputCol="page", numFeatures=1 << PAGE_BITS)
    content = HashingTF(inputCol="_tokens", outputCol="content", numFeatures=1 << CONTENT_BITS, binary=True)
    return content.transform(page.transform(measured)).drop("_tokens", *numbers)


def _sparse(vector: Column, fields: Sequence[str] = ("indices", "values")) -> Column:
    """These fields of a sparse vector."""
    return F.struct(*(F.unwrap_udt(vector)[field].alias(field) for field in fields))


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each sparse vector's entries end, their indices and their values (1 if none came along)."""
    indices = vectors.field("indices")
    ends, index = np.cumsum(indices.value_lengths().to_numpy(zero_copy_only=False)), indices.flatten().to_numpy()
    return ends, index, np.ones(len(index)) if vectors.type.num_fields == 1 else vectors.field("values").flatten().to_numpy()


def _log_odds(weights: np.ndarray, ends: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Weighted sum of each vector; the last weight is the intercept."""
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    return np.bincount(row, weights[index] * value, len(ends)) + weights[-1]


def _all_log_odds(weights: np.ndarray, vectors: pa.StructArray) -> np.ndarray:
    """`_log_odds` of any number of vectors, a few at a time: the sums need several times the vectors' memory."""
    some = (vectors.slice(i, STEP) for i in range(0, len(vectors), STEP))
    return np.concatenate([np.empty(0), *(_log_odds(weights, *_entries(part)) for part in some)])


def _margin(vector: Column, weights: np.ndarray, sent: Sequence[str] = ("indices", "values")) -> Column:
    """Log-odds that a view with these weights gives a document; ``sent`` are the vector's fields that are needed."""
    @F.arrow_udf("double")
    def margin(vectors: pa.Array) -> pa.Array:
        return pa.array(_all_log_odds(weights, vectors))

    # A filter on the result would else be tried ahead of it, with a second Python worker for each task.
    return margin.asNondeterministic()(_sparse(vector, sent))


class Judges(NamedTuple):
    """Views that say which documents are lessons: those of which one is sure and no other is sure of the opposite."""

    views: dict[str, np.ndarray]
    #: The log-odds of each view from which on, or up to which, it is sure of label 1, or 0.
    good: dict[str, float]
    poor: dict[str, float]

    def lessons(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The lessons of a batch of documents, with their ``label``."""
        ones, zeros = np.zeros(len(batch), bool), np.zeros(len(batch), bool)
        for view, weights in self.views.items():
            margin = _all_log_odds(weights, batch.column(view))
            one = margin >= self.good[view]
            ones |= one
            zeros |= ~one & (margin <= self.poor[view])
        return batch.append_column("label", pa.array(ones.astype(float))).filter(pa.array(ones != zeros))


def _learn(lessons: DataFrame, views: dict[str, np.ndarray], judges: Judges | None = None) -> dict[str, np.ndarray]:
    """The weights of all views after one reading of ``lessons`` (a vector per view, and a 0/1 ``label``) of any number.

    Weights that saw large gradients move in smaller steps.  A partition counts
    by its number of lessons; without any lesson the weights stay.  With ``judges``
    the documents have no label yet: the same Python worker judges them and learns.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught, n = {view: (weights.copy(), np.ones(len(weights))) for view, weights in views.items()}, 0
        for batch in batches:
            batch = judges.lessons(batch) if judges else batch
            label = batch.column("label").to_numpy()
            for view, (own, seen) in taught.items():
                for start in range(0, len(label), STEP):
                    ends, index, value = _entries(batch.column(view).slice(start, STEP))
                    error = 1 / (1 + np.exp(-np.clip(_log_odds(own, ends, index, value), -30, 30))) - label[start:start + STEP]
                    slope = np.bincount(index, np.repeat(error, np.diff(ends, prepend=0)) * value, len(own))
                    slope[-1] = error.sum()
                    seen += slope ** 2
                    own -= RATE * slope / np.sqrt(seen)
            n += len(label)
        for view, (own, _) in taught.items() if n else ():
            pieces = [own[i:i + PIECE] for i in range(0, len(own), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([view] * len(pieces)), pa.array(range(len(pieces)), pa.int32()), pa.array([float(n)] * len(pieces)),
                 pa.array(pieces, pa.list_(pa.float64()))], names=["view", "piece", "n", "weights"])

    mean = Summarizer.metrics("mean").summary(array_to_vector("weights"), F.col("n"))
    pieces = (lessons.select(*(_sparse(F.col(view), SENT[view]).alias(view) for view in views), *([] if judges else ["label"]))
              .mapInArrow(read, "view string, piece int, n double, weights array<double>")
              .groupBy("view", "piece").agg(vector_to_array(mean["mean"]).alias("weights")).orderBy("piece").collect())
    return {view: np.concatenate([piece.weights for piece in pieces if piece.view == view]) if pieces else weights
            for view, weights in views.items()}


def _sure_beyond(margin: np.ndarray, label: np.ndarray, sure: float) -> float:
    """The least log-odds from which on this share of the documents has label 1; infinite without enough of them."""
    order = np.argsort(-margin)
    right = np.cumsum(label[order]) / np.arange(2, len(label) + 2)
    return margin[order][np.flatnonzero(right >= sure)[-1]] if (right >= sure).any() else np.inf


def _in_order(margin: np.ndarray, label: np.ndarray) -> float:
    """How often a document of label 1 lies above one of label 0."""
    ones, zeros = margin[label == 1], np.sort(margin[label == 0])
    return float(np.searchsorted(zeros, ones).mean() / len(zeros))


class Classifier:
    """The weights of the trained views and the model that joins them."""

    def __init__(self, views: dict[str, np.ndarray], joined: LogisticRegressionModel) -> None:
        self.views, self.joined = views, joined

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability that a document is fit for training."""
        margins = _margins(self.views, with_views(rows_of(docs, "text", "source", "lang")).drop("text"))
        scored = self.joined.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("").transform(margins)
        return restored(scored, docs, score=vector_to_array("_probability")[1])


def _margins(views: dict[str, np.ndarray], rows: DataFrame) -> DataFrame:
    """Log-odds of each view, also as one vector."""
    rows = rows.withColumns({f"{view}_margin": _margin(F.col(view), weights, SENT[view]) for view, weights in views.items()})
    return VectorAssembler(inputCols=[f"{view}_margin" for view in VIEWS], outputCol="_margins").transform(rows)


def _first(ids: DataFrame, n: int) -> DataFrame:
    """``n`` rows in the order of a hash of doc_id: a fixed sample of bounded size."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(n)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, rounds: int = 2,
          sure: float = 0.95) -> Classifier | None:
    """Co-train the two views; None if the labels don't hold both classes.

    ``labels`` has doc_id and a 0/1 ``label``; null ones are ignored, and of
    several for one document the lowest counts.  At most ``max_labelled``
    labelled documents are used, one row for each id, and one in five of them for calibration.  All other
    documents count as unlabelled, and every round judges them all.  A view is sure
    of log-odds from which on it is right about this share of the held-out documents;
    where the views are sure of opposites, there is no lesson.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    picked = F.broadcast(saved(_first(known, max_labelled), "picked-labels"))
    docs = docs.select("doc_id", "text", "source", "lang")
    labelled_docs = docs.join(picked, "doc_id").groupBy("doc_id", "label").agg(F.min(F.struct("text", "source", "lang")).alias("doc"))
    rows = saved(with_views(labelled_docs.select("doc_id", "label", "doc.*")).select(
        F.col("label").cast("double"), *VIEWS,
        (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) == 0).alias("held_out")), "training-rows").coalesce(PARTS)
    labelled, held_out = rows.where("not held_out"), rows.where("held_out")
    if any(part.select("label").distinct().count() < 2 for part in (labelled, held_out)):
        return None
    unlabelled = saved(with_views(docs.join(picked, "doc_id", "left_anti")).select(*VIEWS), "unlabelled-rows")

    def fit(view: str) -> np.ndarray:
        model = LogisticRegression(featuresCol=view, maxIter=25, tol=1e-4, regParam=2e-3,
                                   standardization=view == "page").fit(labelled)
        return np.append(model.coefficients.toArray(), model.intercept)

    def on_held_out(views: dict[str, np.ndarray]) -> pd.DataFrame:
        return _margins(views, held_out).select("label", *(f"{view}_margin" for view in VIEWS)).toPandas()

    by_labels = {view: fit(view) for view in VIEWS}
    views, first = by_labels, on_held_out(by_labels)
    for _ in range(rounds):
        known = on_held_out(views)
        good = {view: _sure_beyond(known[f"{view}_margin"].to_numpy(), known.label.to_numpy(), sure) for view in VIEWS}
        poor = {view: -_sure_beyond(-known[f"{view}_margin"].to_numpy(), 1 - known.label.to_numpy(), sure) for view in VIEWS}
        learned = _learn(unlabelled, by_labels, Judges(views, good, poor))
        last, views = on_held_out(learned), {}
        for view in VIEWS:
            start, end = first[f"{view}_margin"].to_numpy(), last[f"{view}_margin"].to_numpy()
            marks = [_in_order((1 - way) * start + way * end, first.label.to_numpy()) for way in WAYS]
            way = WAYS[int(np.argmax(marks))]
            views[view] = (1 - way) * by_labels[view] + way * learned[view]
    joined = LogisticRegression(featuresCol="_margins", regParam=1e-3).fit(_margins(views, held_out))
    return Classifier(views, joined)


def fit_for_training(labels: DataFrame) -> DataFrame:
    """Labels of good quality and not toxic, as one 0/1 label."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("label"))


def classify(docs: DataFrame, labels: DataFrame, keep_at: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``keep``.

    Without labels of both classes nothing can be learned: the score is null and
    every row stays.
    """
    model = train(docs, fit_for_training(labels))
    scored = model.score(docs) if model else docs.withColumn("score", F.lit(None).cast("double"))
    return scored.withColumn("keep", F.coalesce(F.col("score") >= keep_at, F.lit(True)))


def drop_poor(docs: DataFrame, labels: DataFrame, keep_at: float = 0.5) -> DataFrame:
    """``docs`` without the rows that `classify` rejects; columns as before."""
    return restored(classify(rows_of(docs, "doc_id", "text", "source", "lang"), labels, keep_at).where("keep"), docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and decision for every document."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels")).select("doc_id", "score", "keep")
