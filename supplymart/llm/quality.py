"""Text quality by positive-unlabelled learning.

Good documents are easy to name, while nobody can list all ways to be bad. The classifier therefore
learns from trusted good documents and from unlabelled web text, of which an unknown share is good. That
share, the class prior, is estimated first; the model then minimises the non-negative unbiased risk of
Kiryo et al. (2017), which stands in for the risk on labelled bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.labelled import held_out, training_texts
from supplymart.llm.storage import table
from supplymart.llm.words import chunks, shingle_hashes, text_slices, word_hashes

#: Trusted and unlabelled documents that the model is fitted on at most, each.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3
_BINS = 20
_KINDS = np.zeros((5, 256), bool)  # upper case, digits, symbols, line breaks, vowels
for _k, _members in enumerate((range(65, 91), range(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], [10], b"aeiouAEIOU")):
    _KINDS[_k, list(_members)] = True
FEATURES = (
    "upper case", "digits", "symbols", "line breaks", "vowels",
    "length", "word length", "distinct words", "commonest word", "distinct triples",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Ten measures of each text, in the order of `FEATURES`; shares lie between 0 and 1."""
    out = np.zeros((len(texts), len(FEATURES)))
    words, bounds = word_hashes(pc.utf8_lower(texts))
    for k, text in enumerate(texts.cast(pa.large_binary())):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        own = words[bounds[k] : bounds[k + 1]]
        if len(own):
            counts = np.bincount(data, minlength=256)
            _, repeats = np.unique(own, return_counts=True)
            triples = shingle_hashes(own, 3)
            out[k, :5] = _KINDS @ counts / len(data)
            out[k, 5:] = (
                np.log(len(own)), len(data) / len(own), len(repeats) / len(own) ** 0.9,
                repeats.max() / len(own), len(np.unique(triples)) / len(triples),
            )
    return out


class QualityModel(NamedTuple):
    """An additive model: each measure falls into a bin, and the bins' weights add up."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def places(self, features: np.ndarray) -> np.ndarray:
        own = [np.searchsorted(self.edges[j], features[:, j], "right") for j in range(features.shape[1])]
        return np.stack(own, axis=1) + np.arange(features.shape[1]) * _BINS

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.places(features)].sum(axis=1) + self.bias)))


def _descend(places: np.ndarray, weights: np.ndarray, bias: float, slope, steps: int) -> tuple[np.ndarray, float]:
    """Adam steps; `slope` gives the derivative of the risk by each row's score."""
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for k in range(1, steps + 1):
        by_row = slope(weights[places].sum(axis=1) + bias)
        change = np.bincount(places.ravel(), np.repeat(by_row, places.shape[1]), len(weights)) + 1e-4 * weights
        change = np.append(change, by_row.sum())
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change**2
        move = 0.05 * first / (1 - 0.9**k) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among unlabelled text, from scores that tell the two samples apart.

    Above any threshold, unlabelled text holds at least the prior's share of what trusted text holds
    there. The smallest such ratio, over thresholds that keep at least half the trusted text, is the
    tightest estimate.
    """
    at = np.quantile(trusted, np.linspace(0.02, 0.5, 25))
    ratios = (unlabelled[:, None] >= at).mean(axis=0) / (trusted[:, None] >= at).mean(axis=0)
    return float(np.clip(ratios.min(), 0.05, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `rows` trusted and `rows` unlabelled documents, none of them held out.

    Only documents labelled 1 are used as labelled. Without any the score is one half throughout.
    """
    good = labels.where(F.col(label) == 1)
    sample = training_texts(docs, good, label, rows, unlabelled=rows).mapInArrow(
        _feature_batches, "label int, features array<double>"
    )
    found = sample.toArrow()
    trusted = found["label"].is_valid().to_numpy()
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    weights = np.zeros(len(FEATURES) * _BINS)
    if not trusted.any() or trusted.all():
        return QualityModel(np.zeros((len(FEATURES), _BINS - 1)), weights, 0.0)
    # Half the bins follow the unlabelled text's quantiles, the rest lie evenly over its range.
    free = features[~trusted]
    quantiles = np.quantile(free, np.linspace(0, 1, _BINS // 2 + 1)[1:-1], axis=0)
    even = np.linspace(free.min(axis=0), free.max(axis=0), _BINS // 2 + 2)[1:-1]
    model = QualityModel(np.sort(np.concatenate([quantiles, even])).T.copy(), weights, 0.0)
    model = model._replace(edges=np.sort(model.edges, axis=1))
    places, n, m = model.places(features), trusted.sum(), (~trusted).sum()
    sigmoid = lambda z: 1 / (1 + np.exp(-z))

    apart = lambda z: np.where(trusted, (sigmoid(z) - 1) / n, sigmoid(z) / m)
    weights, bias = _descend(places, weights, 0.0, apart, 300)
    told = weights[places].sum(axis=1) + bias
    prior = estimate_prior(told[trusted], told[~trusted])

    def risk_slope(z: np.ndarray) -> np.ndarray:
        as_bad = np.logaddexp(0, z)  # loss of calling a row bad when it is scored z
        bad_risk = as_bad[~trusted].mean() - prior * as_bad[trusted].mean()
        bad = np.where(trusted, -prior * sigmoid(z) / n, sigmoid(z) / m)
        # A negative risk is over-fitting: step back from it instead.
        return np.where(trusted, prior * (sigmoid(z) - 1) / n, 0) + bad if bad_risk >= 0 else -bad

    weights, bias = _descend(places, np.zeros(len(weights)), 0.0, risk_slope, 600)
    return model._replace(weights=weights, bias=float(bias))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found = text_features(batch["text"])
        bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURES)
        features = pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))
        yield pa.RecordBatch.from_arrays([batch["label"], features], ["label", "features"])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document: `doc_id`, `held_out`, `score` and `predicted` (1 from 0.3 on).

    The score is the probability that the text is good, from the text alone. Null and empty texts get
    the score of a text without words. Rows stay one to one, repeated ones too.
    """
    model = fit_quality(docs, labels)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        pieces = [model.scores(text_features(t)) for t in text_slices(texts)]
        return pa.array(np.concatenate(pieces or [np.zeros(0)]), pa.float64())

    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(F.coalesce("text", F.lit(""))).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document of the `documents` table, learnt from the `labels` table."""
    return quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
