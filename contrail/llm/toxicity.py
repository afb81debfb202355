"""Toxicity by a classifier chain: each category's model also sees the probabilities of those before it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import ship_package
from contrail.sources.tables import table_path

# The label columns in chain order: a document's general quality first, then whether it is toxic.
CATEGORIES = ("quality", "toxic")
# At most about this many labelled documents are fitted on, picked by a hash of their id.
TRAINING_ROWS = 8_000
# Features in fewer training texts than this are left out.
LEAST_TEXTS = 3
WORD = re.compile(r"[^\W_]+")
STARTS = (4, 5)
FOLDS = 3
EPOCHS = 8
# Standard errors that a feature's log odds must differ from 0 by.
LEAST_ERRORS = 2
THRESHOLD = 0.5


def word_features(text: str | None) -> set[str]:
    """The lower-case words of a text and their first four and five letters; none for null.

    Inflected and compound forms share their beginning, so forms that no labelled text has are known by it.
    """
    words = set(WORD.findall((text or "").lower()))
    return words.union(*[{word[:letters] + "*" for word in words} for letters in STARTS])


def _sigmoid(value: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(value, -50, 50))))


@dataclass
class LinearModel:
    """A logistic model: weights of the features and of the earlier categories' probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, known: np.ndarray, earlier: np.ndarray) -> float:
        return _sigmoid(self.weights[known].sum() + self.earlier @ earlier + self.intercept)


def log_odds(rows: list[np.ndarray], labels: np.ndarray, features: int) -> np.ndarray:
    """How much likelier each feature is with the label than without, as a logarithm; 0 where chance may explain it."""
    counts = np.full((2, features), 0.5)
    for known, label in zip(rows, labels):
        counts[int(label), known] += 1
    totals = np.bincount(labels.astype(int), minlength=2) + 1
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    return np.where(np.abs(ratio) > LEAST_ERRORS * np.sqrt((1 / counts).sum(0)), ratio, 0)


def fit_linear(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, features: int) -> LinearModel:
    """Adagrad over the rows in a fixed random order, with features scaled by their log odds.

    With labels of one kind only, the model gives that label.
    """
    model = LinearModel(np.zeros(features), np.zeros(earlier.shape[1]), 0.0)
    if len(set(labels.tolist())) < 2:
        model.intercept = 50.0 if len(labels) and labels[0] else -50.0
        return model
    scale = log_odds(rows, labels, features)
    told = [known[scale[known] != 0] for known in rows]
    seen, seen_earlier, seen_intercept = np.full(features, 1e-2), np.full(earlier.shape[1], 1e-2), 1e-2
    random = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for at in random.permutation(len(rows)):
            known = told[at]
            error = model.probability(known, earlier[at]) - labels[at]
            seen[known] += (error * scale[known]) ** 2
            model.weights[known] -= 0.1 * error * scale[known] ** 2 / np.sqrt(seen[known])
            seen_earlier += (error * earlier[at]) ** 2
            model.earlier -= 0.1 * error * earlier[at] / np.sqrt(seen_earlier)
            seen_intercept += error**2
            model.intercept -= 0.1 * error / seen_intercept**0.5
    return model


@dataclass
class ToxicityChain:
    """Linear models in chain order over one vocabulary."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    models: list[LinearModel]

    def known(self, text: str | None) -> np.ndarray:
        return np.array([self.vocabulary[word] for word in word_features(text) if word in self.vocabulary], np.int64)

    def probabilities(self, text: str | None) -> np.ndarray:
        """The text's probability for each category, one after the other."""
        known, found = self.known(text), np.zeros(len(self.models))
        for at, model in enumerate(self.models):
            found[at] = model.probability(known, found[:at])
        return found

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([self.probabilities(text.as_py()) for text in batch.column(1)]).reshape(-1, len(self.models))
            names = [f"p_{category}" for category in self.categories]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())], ["doc_id", *names])

    def score(self, df: DataFrame) -> DataFrame:
        """``doc_id`` and ``p_<category>`` for each row of ``df``, which needs ``doc_id`` and ``text``."""
        ship_package(df.sparkSession)
        kinds = ", ".join(f"p_{category} double" for category in self.categories)
        return df.select("doc_id", "text").mapInArrow(self._score, f"doc_id long, {kinds}")


def fit_chain(
    df: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, training_rows: int = TRAINING_ROWS
) -> ToxicityChain:
    """A chain fitted on documents of ``df`` that ``labels`` (doc_id and 0/1 columns) covers.

    A later model is trained on out-of-fold probabilities of the earlier ones, since those are as uncertain as
    they will be on new texts. Rows without a text, an id or one of the labels are left out; a document
    labelled twice counts once, with its larger labels. A category that has one kind of label gets it for every
    text, and 0 without any labels.
    """
    whole = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    share = min(1.0, training_rows / max(1, whole.count()))
    picked = whole.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = df.filter(F.col("text").isNotNull()).select("doc_id", "text").dropDuplicates(["doc_id"])
    rows = texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    # The texts are read twice, so that only one text's words are held beside the counts.
    counts: Counter[str] = Counter()
    for row in rows:
        counts.update(word_features(row["text"]))
    vocabulary = {word: at for at, word in enumerate(sorted(w for w, n in counts.items() if n >= LEAST_TEXTS))}
    del counts
    chain = ToxicityChain(categories, vocabulary, [])
    known = [np.sort(chain.known(row["text"])) for row in rows]
    fold = np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    for category in categories:
        wanted = np.array([float(row[category]) for row in rows])
        chain.models.append(fit_linear(known, earlier, wanted, len(vocabulary)))
        if category == categories[-1]:
            break
        unseen = np.zeros(len(rows))
        for part in range(FOLDS):
            others = np.flatnonzero(fold != part)
            model = fit_linear([known[at] for at in others], earlier[others], wanted[others], len(vocabulary))
            for at in np.flatnonzero(fold == part):
                unseen[at] = model.probability(known[at], earlier[at])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(df: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's category probabilities and whether it is rejected as toxic.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows stay. Texts that are null or
    empty score like texts without a known word. No rows give no rows.
    """
    return fit_chain(df, labels).score(df).withColumn("rejected", F.col("p_toxic") >= threshold)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return score_toxicity(documents, spark.read.parquet(table_path(base_dir, "labels")))


def remove_toxic(df: DataFrame, labels: DataFrame) -> DataFrame:
    """``df`` without the documents that the chain rejects; documents without an id stay."""
    rejected = score_toxicity(df, labels).filter("rejected").select("doc_id").distinct()
    return df.join(rejected, "doc_id", "left_anti").select(df.columns)
