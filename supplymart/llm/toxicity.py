"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text and the first letters of words learns which of them mark
toxic documents. Where a training text mentions a group of people, the mention is swapped for others
and the model is penalised for changing its score, so that naming a group does not count as toxic.
"""

from __future__ import annotations

import re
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
from supplymart.llm.words import PUNCTUATION, chunks, text_slices, word_hashes

#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 10_000
THRESHOLD = 0.5
#: Identity terms by kind; each is swapped for the next of its kind, the last for the first.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("persons", "gay", "lesbian", "bisexual", "transgender", "straight"),
    ("folk", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("human", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("humans", "black", "white", "asian", "latino", "african", "european"),
    ("citizens", "immigrants", "refugees", "foreigners", "migrants"),
    ("individuals", "disabled", "deaf", "blind", "elderly", "young"),
)
_FEATURES = 1 << 20
_PREFIX = 4
_SWAP = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind)}
_TERMS = re.compile(r"\b(?:" + "|".join(_SWAP) + r")\b")


def swap_identity_terms(text: str) -> str:
    """The text in lower case with each identity term exchanged for another of its kind."""
    return _TERMS.sub(lambda m: _SWAP[m[0]], text.lower())


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of all words of the texts, and the text each belongs to; with repeats."""
    lower = pc.utf8_lower(texts)
    for salt, prefix in ((0, None), (1, _PREFIX)):
        words, bounds = word_hashes(lower, PUNCTUATION, prefix)
        yield ((words >> np.uint64(salt)) % np.uint64(_FEATURES)).astype(np.int64), np.repeat(
            np.arange(len(texts)), np.diff(bounds)
        )


class ToxicityModel(NamedTuple):
    """Features that matter (in rising order), their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; every feature counts once a text."""
        total = np.full(len(texts), self.bias)
        weight = np.zeros(_FEATURES)
        weight[self.features] = self.weights
        found = [np.zeros(0, np.int64)]
        for features, owner in _features(texts):
            known = np.flatnonzero(weight[features])
            found.append(owner[known] * _FEATURES + features[known])
        once = np.unique(np.concatenate(found))
        total += np.bincount(once // _FEATURES, weight[once % _FEATURES], len(texts))
        return 1 / (1 + np.exp(-total))


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each text once, and those of its swapped form if it names a group."""
    for batch in chunks(batches, "text"):
        texts = batch["text"].to_pylist()
        swapped = [swap_identity_terms(t) if _TERMS.search(t.lower()) else "" for t in texts]
        columns = []
        for rows in (batch["text"], pa.array(swapped, pa.string())):
            both = np.unique(np.concatenate([owner * _FEATURES + f for f, owner in _features(rows)]))
            bounds = np.searchsorted(both // _FEATURES, np.arange(len(texts) + 1)).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(bounds, pa.array((both % _FEATURES).astype(np.int32))))
        yield pa.RecordBatch.from_arrays([batch["label"], *columns], ["label", "features", "swapped"])


class _Rows:
    """Sparse rows of ones: products with a weight vector and back."""

    def __init__(self, lists: list[np.ndarray], columns: int):
        self.owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        self.column = np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64)
        self.shape = len(lists), columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.owner], self.shape[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows: int = TRAINING_ROWS,
    swap_penalty: float = 10.0,
    sparsity: float = 3e-4,
    steps: int = 250,
) -> ToxicityModel:
    """Fit on at most `rows` labelled documents that are not held out.

    Minimises the log loss plus `swap_penalty` times the squared score change under swapped identity
    terms, with an absolute-value penalty that leaves few words with a weight. Features seen in fewer
    than three texts are left out. Without both labels the model gives every text the known label's share.
    """
    sample = training_texts(docs, labels, label, rows)
    found = sample.mapInArrow(_sample_batches, "label int, features array<int>, swapped array<int>").toArrow()
    y = found["label"].to_numpy().astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)

    def lists(column: str) -> list[np.ndarray]:
        whole = found[column].combine_chunks()
        flat, bounds = whole.flatten().to_numpy(), np.append(0, np.cumsum(whole.value_lengths().to_numpy()))
        return [flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    own, other = lists("features"), lists("swapped")
    named = [k for k, x in enumerate(other) if len(x)]
    counts = np.bincount(np.concatenate(own + other), minlength=_FEATURES)
    kept = np.flatnonzero(counts >= 3)
    place = np.full(_FEATURES, -1)
    place[kept] = np.arange(len(kept))
    narrow = lambda rows: _Rows([p[p >= 0] for p in (place[x] for x in rows)], len(kept))
    x, before, after = narrow(own), narrow([own[k] for k in named]), narrow([other[k] for k in named])

    # Accelerated proximal gradient steps, each weight's as long as the loss bends little along it.
    weights = moving = np.zeros(len(kept))
    bend = (1 + np.sqrt(counts[kept] / len(y)) * np.sqrt(np.bincount(x.owner, minlength=len(y)).mean())) / 4
    if named:
        changed = [np.setxor1d(own[k], other[k]) for k in named]
        swapped = narrow(changed)
        bend += swap_penalty * max(map(len, changed)) * swapped.back(np.ones(len(named))) / len(named)
    rate = 1 / bend
    for k in range(steps):
        error = 1 / (1 + np.exp(-(x.times(moving) + bias))) - y
        slope = x.back(error) / len(y)
        if named:
            change = before.times(moving) - after.times(moving)
            slope += swap_penalty * (before.back(change) - after.back(change)) / len(named)
        new = moving - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        moving = new + k / (k + 3) * (new - weights)
        weights, bias = new, bias - error.mean()
    used = np.flatnonzero(weights)
    return ToxicityModel(kept[used], weights[used], float(bias))


def _score_column(model: ToxicityModel):
    @arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(t) for t in text_slices(texts)] or [np.zeros(0)]), pa.float64())

    return toxicity_score


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document: `doc_id`, `held_out`, `score` and `predicted` (1 from 0.5 on).

    The score is the probability of the label `toxic`, from the text alone. Null texts count as empty;
    an empty text gets the score of a text without known words. Rows stay one to one, repeated ones too.
    """
    score = _score_column(fit_toxicity(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.coalesce("text", F.lit(""))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are not predicted toxic, with all their columns; null texts stay."""
    score = _score_column(fit_toxicity(docs, labels))
    return docs.where(F.col("text").isNull() | (score(F.coalesce("text", F.lit(""))) < THRESHOLD))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of the `documents` table, learnt from the `labels` table."""
    return toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
