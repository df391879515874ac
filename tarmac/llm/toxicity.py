"""Toxic text, scored by a linear classifier that learns from many weak voters."""

from __future__ import annotations

import re
import zlib
from collections.abc import Container, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tarmac.llm.labelled import fold, labelled_sample
from tarmac.llm.tables import Columns, map_rows, read

#: Labelled documents of each class that the voters and the classifier are fitted on.
SAMPLE_PER_CLASS = 2500
#: Lengths of the word beginnings that pattern voters look for; whole words go to lexicon voters.
BEGINNINGS = (4, 5, 6)
#: Voters of each kind. Terms are dealt out to them, so no voter rests on one term alone.
VOTERS_PER_KIND = 6
#: Precisions that voters are told apart by, so that weak terms do not blur strong ones.
PRECISION_BANDS = 4
#: Standard deviations by which a term is more frequent in toxic documents than chance explains.
MIN_EXCESS = 4
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.99

_WORD = re.compile(r"[^\W\d_]+")

Weights = dict[str, float]


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """How likely each text is toxic, from 0 to 1: doc_id and score.

    ``labels`` holds doc_id and label (1 toxic, 0 not).  A labelled sample gives the
    terms that voters look for.  A generative model then estimates how far to trust
    each voter, and which ones repeat each other; the given labels anchor it, and the
    votes alone decide on each document.  Its posterior labels train the linear classifier that scores
    all texts.  Null and empty texts hold no term and get the lowest score.  Without
    labels of both classes no term is known and every score is the same.
    """
    sample = labelled_sample(docs, labels.where("label IN (0, 1)"), sample_per_class)
    precision = telling_terms(sample)
    held = _with_terms(sample, precision).collect()
    return scored(docs, fit(((row.doc_id, row.label, row.terms) for row in held), precision))


def _with_terms(sample: DataFrame, known: Container[str] | None = None) -> DataFrame:
    """doc_id, label and the distinct terms of each text; only the ``known`` ones, if given."""
    schema = StructType(
        [
            StructField("doc_id", LongType()),
            StructField("label", IntegerType()),
            StructField("terms", ArrayType(StringType())),
        ]
    )

    def build():
        def found(text: str) -> list[str]:
            return [term for term in terms(text) if known is None or term in known]

        return lambda rows: rows | {"terms": [found(text) for text in rows["text"]]}

    return map_rows(sample.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text"), build, schema)


def terms(text: str) -> set[str]:
    """The distinct words of a text and the beginnings of longer words, which end in a star."""
    words = set(_WORD.findall(text.lower()))
    return words.union(word[:size] + "*" for size in BEGINNINGS for word in words if len(word) > size)


def fit(sample: Iterable[tuple[int, int, list[str]]], precision: dict[str, float]) -> Weights:
    """Weights of the terms in ``precision``; the empty term holds the intercept."""
    rows = sorted((doc_id, label, sorted(found)) for doc_id, label, found in sample)
    lexicon = sorted(precision)
    if not lexicon:
        return {"": -1.0}
    column = {term: i for i, term in enumerate(lexicon)}
    present = np.zeros((len(rows), len(lexicon)))
    for i, (_, _, found) in enumerate(rows):
        present[i, [column[term] for term in found]] = 1
    voters = np.array([voter(term, precision[term]) for term in lexicon])
    votes = np.stack([present[:, voters == v].max(axis=1) for v in np.unique(voters)], axis=1)
    weights = linear_classifier(present, posterior(votes, np.array([label for _, label, _ in rows])))
    return dict(zip(["", *lexicon], weights.tolist(), strict=True))


def telling_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that toxic documents hold more often than chance explains, with the share of toxic ones among their documents.

    A term of a small language is rare, and its beginning may also occur in clean
    text, so neither a high count nor a high precision is asked for by itself.
    Terms are counted on the executors; most occur once and never reach the driver.
    """
    share = sample.select(F.avg("label")).first()[0]
    if share is None or not 0 < share < 1:
        return {}
    counts = _with_terms(sample).select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("every"))
    excess = F.col("toxic") - F.col("every") * share
    telling = counts.where((F.col("toxic") > 1) & (excess >= MIN_EXCESS * F.sqrt(F.col("every") * share * (1 - share))))
    return {row.term: row.toxic / row.every for row in telling.collect()}


def voter(term: str, precision: float) -> int:
    kind = len(term) if term.endswith("*") else 0
    band = min(int(precision * PRECISION_BANDS), PRECISION_BANDS - 1)
    return (kind * PRECISION_BANDS + band) * VOTERS_PER_KIND + zlib.crc32(term.encode()) % VOTERS_PER_KIND


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row is positive, from the votes alone; ``labels`` only anchor how far voters are trusted.

    Expectation-maximisation over a hidden label and each voter's rate of votes under
    either label, which counts given and estimated labels alike.  A row whose votes speak
    against its label is overruled.  Voters that still agree once the label is known repeat
    each other; each one's evidence is divided by how many voters it stands for.
    """
    given = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    p = given
    for _ in range(rounds):
        known = (p + given) / 2
        prior = np.clip(known.mean(), 0.01, 0.99)
        hit = (known @ votes + 1) / (known.sum() + 2)
        false = ((1 - known) @ votes + 0.1) / ((1 - known).sum() + 2)
        left = votes - np.outer(known, hit) - np.outer(1 - known, false)
        scale = np.sqrt((left**2).mean(axis=0)) + 1e-9
        agreement = np.clip((left / scale).T @ (left / scale) / len(votes), 0, 1)
        share = 1 / np.where(agreement > 0.2, agreement, 0).sum(axis=1).clip(1)
        evidence = votes * np.log(hit / false) + (1 - votes) * np.log((1 - hit) / (1 - false))
        p = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ share, -30, 30)))
    return p


def linear_classifier(features: np.ndarray, target: np.ndarray, ridge: float = 0.01, steps: int = 400) -> np.ndarray:
    """Logistic regression on soft labels: the intercept, then a weight for each feature."""
    x = np.concatenate([np.ones((len(features), 1)), features], axis=1)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    pace = 4 / (np.square(x).sum(axis=1).mean() + ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - p) / len(x) - ridge / len(x) * weights
        speed = 0.9 * speed + pace * slope
        weights += speed
    return weights


def scored(docs: DataFrame, weights: Weights) -> DataFrame:
    schema = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType())])

    def build():
        def logit(text: str) -> float:
            return weights[""] + sum(weights.get(term, 0.0) for term in terms(text))

        def run(rows: Columns) -> Columns:
            logits = np.array([logit(text or "") for text in rows["text"]])
            return {"doc_id": rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(logits, -700, 700)))}

        return run

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the documents table; a fifth of the labelled documents is held out of training."""
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).where(fold(5) != 0)
    scores = toxicity_scores(read(spark, root, "documents"), labels)
    return scores.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
