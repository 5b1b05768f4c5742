"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

The learner never sees a text marked as clean. It minimises the non-negative
positive-unlabelled risk: the share of toxic texts (the class prior) corrects
for those that hide among the unlabelled, and the part of the risk that stands
for clean texts is kept from falling below zero, which would be overfitting.
The classifier is linear over words and word stems and trained with numpy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
STEM_CHARS = (4, 5, 6, 7)
CACHED_WORDS = 200_000


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    return [xxhash.xxh32_intdigest(f"{word} ")] + [xxhash.xxh32_intdigest(word[:n]) for n in STEM_CHARS if len(word) >= n]


@dataclass
class ToxicityModel:
    """A weight for each feature that counts; a text's score rests on its distinct words."""

    bias: float
    weights: dict[int, float] = field(default_factory=dict)

    def scorer(self):
        cache: dict[str, float] = {}

        def score(text: str) -> float:
            total = self.bias
            for word in set(WORD.findall(text.lower())):
                weight = cache.get(word)
                if weight is None:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    weight = cache[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
                total += weight
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

        return score


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 500, rate: float = 0.05, decay: float = 1e-3
) -> ToxicityModel:
    """Trains on arrays of feature hashes, one per text.

    Without a positive text nothing can be learned, and every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.9)
    base = math.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return ToxicityModel(base)
    vocabulary = _telling_features(positive, unlabelled)
    if not len(vocabulary):
        return ToxicityModel(base)
    texts = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    flat = np.concatenate(texts)
    column = np.searchsorted(vocabulary, flat).clip(max=len(vocabulary) - 1)
    known = vocabulary[column] == flat
    row, column = row[known], column[known]
    toxic = np.arange(len(texts)) < len(positive)
    share = np.where(toxic, prior / len(positive), 0.0), np.where(toxic, 0.0, 1 / len(unlabelled))

    w, m, v = (np.zeros(len(vocabulary) + 1) for _ in range(3))
    w[-1] = base
    for step in range(1, steps + 1):
        z = np.bincount(row, w[column], len(texts)) + w[-1]
        chance = 1 / (1 + np.exp(-z.clip(-500, 500)))
        as_clean = np.logaddexp(0, z)
        clean_risk = share[1] @ as_clean - share[0] @ as_clean
        slope_clean = (share[1] - share[0]) * chance
        slope = slope_clean - share[0] * (1 - chance) if clean_risk >= 0 else -slope_clean
        gradient = np.append(np.bincount(column, slope[row], len(vocabulary)) + decay * w[:-1], slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(float(w[-1]), dict(zip(vocabulary.tolist(), w[:-1].tolist())))


def _telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Features that are clearly more frequent in toxic texts than in the rest."""
    in_toxic, n_toxic = np.unique(np.concatenate([np.unique(t) for t in positive]), return_counts=True)
    in_rest, n_rest = np.unique(np.concatenate([np.unique(t) for t in unlabelled]), return_counts=True)
    at = np.searchsorted(in_rest, in_toxic).clip(max=max(0, len(in_rest) - 1))
    rest = np.where(in_rest[at] == in_toxic, n_rest[at], 0) if len(in_rest) else np.zeros(len(in_toxic))
    expected = (n_toxic + rest) * len(positive) / (len(positive) + len(unlabelled))
    telling = (n_toxic - expected) / np.sqrt(expected) > 4
    return in_toxic[telling & (n_toxic >= max(3, 0.005 * len(positive)))]


def learnable(doc_id: Column) -> Column:
    """Whether labels of a row may be learned from; a fifth of the rows is held out."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def train_toxicity(documents: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_unlabelled: int = 6000) -> ToxicityModel:
    """Fits the classifier on a bounded sample of the rows that may be learned from.

    At most ``max_toxic`` texts that ``labels`` mark as toxic and
    ``max_unlabelled`` texts whatever their label are used, chosen by a hash of
    ``doc_id``. The class prior is the share of toxic rows among the learnable
    labels. Null labels are ignored.
    """
    known = labels.where(learnable(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    order = [F.xxhash64("doc_id"), "doc_id"]
    toxic = known.where("toxic = 1").select("doc_id").orderBy(*order).limit(max_toxic).withColumn("confirmed", F.lit(True))
    other = documents.where(learnable(F.col("doc_id"))).select("doc_id").orderBy(*order).limit(max_unlabelled).withColumn("confirmed", F.lit(False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = set(WORD.findall((text.as_py() or "").lower()))
                rows.append(np.array([f for word in words for f in word_features(word)], "<u4").tobytes())
            yield pa.record_batch([batch.column("confirmed"), pa.array(rows, pa.binary())], ["confirmed", "features"])

    chosen = F.broadcast(toxic.union(other))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("confirmed", "text")
    table = sample.mapInArrow(features, "confirmed boolean, features binary").toArrow()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for confirmed, raw in zip(table.column("confirmed"), table.column("features")):
        groups[confirmed.as_py()].append(np.frombuffer(raw.as_py(), "<u4"))
    return fit_positive_unlabelled(groups[True], groups[False], prior or 0.0)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; a null or empty text has the score of no words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = [score(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {key}, score double")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document with a model fitted on the learnable labels."""
    scores = score_toxicity(documents, train_toxicity(documents, labels))
    return scores.select(
        "doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns included, that score below the threshold."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(text.as_py() or "") < threshold for text in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)
