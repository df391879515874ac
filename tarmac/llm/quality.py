"""Text quality, scored by how much better good than bad labelled text compresses a document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tarmac.llm.compression import DictionarySizes, raw_dictionary
from tarmac.llm.labelled import fold, labelled_sample
from tarmac.llm.tables import Columns, map_rows, read

DICTIONARY_BYTES = 110 << 10
PIECE_BYTES = 200
WINDOW_BYTES = 2048
LEVEL = 6
#: Labelled documents of each class that a model is fitted on.
SAMPLE_PER_CLASS = 2000

Model = tuple[list[bytes], tuple[float, float]]


def quality_scores(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """How likely each text is of good quality, from 0 to 1: doc_id and score.

    ``labels`` holds doc_id and label (1 good, 0 bad).  Two dictionaries are made
    of good and of bad text, and the difference of a document's compressed sizes
    under the two, for each byte, becomes a probability by a logistic curve fitted
    on labelled documents that the dictionaries were not made of.  Null and empty
    texts get the score of no difference.  Without labels of both classes, every
    score is one half.
    """
    sample = labelled_sample(docs, labels.where("label IN (0, 1)"), sample_per_class)
    model = fit(sample.select("doc_id", "label", "text").toLocalIterator(prefetchPartitions=False))
    return scored(docs, model)


def fit(sample) -> Model:
    """Dictionaries from half of the sample, the calibration curve from the other half."""
    halves: dict[tuple[int, bool], list[str]] = {(label, held): [] for label in (0, 1) for held in (False, True)}
    for row in sorted(sample, key=lambda row: row.doc_id):
        texts = halves[row.label, False], halves[row.label, True]
        texts[len(texts[0]) > len(texts[1])].append(row.text)
    if not all(halves.values()):
        return [b"", b""], (0.0, 0.0)
    dictionaries = [raw_dictionary(halves[label, False], DICTIONARY_BYTES, PIECE_BYTES) for label in (0, 1)]
    sizes = DictionarySizes(dictionaries, WINDOW_BYTES, LEVEL)
    gaps = [[difference(sizes, text) for text in halves[label, True]] for label in (0, 1)]
    return dictionaries, logistic_curve(np.array(gaps[0]), np.array(gaps[1]))


def difference(sizes: DictionarySizes, text: str) -> float:
    bad, good = sizes.ratios(text)
    return float(bad - good)


def logistic_curve(low: np.ndarray, high: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability that a value belongs to ``high``, both classes weighing the same."""
    x = np.concatenate([low, high])
    y = np.repeat([0.0, 1.0], [len(low), len(high)])
    weight = np.where(y == 1, 0.5 / len(high), 0.5 / len(low))
    centre, spread = x.mean(), x.std() or 1.0
    features = np.stack([(x - centre) / spread, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (y - p)) - 1e-4 * beta
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(2)
        beta += np.linalg.solve(curve, slope)
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    dictionaries, (slope, intercept) = model
    schema = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType())])

    def build():
        sizes = DictionarySizes(dictionaries, WINDOW_BYTES, LEVEL)

        def run(rows: Columns) -> Columns:
            gaps = np.array([difference(sizes, text or "") for text in rows["text"]])
            return {"doc_id": rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(slope * gaps + intercept, -700, 700)))}

        return run

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the documents table; a third of the labelled documents is held out of training."""
    labels = read(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(fold(3) != 1)
    scores = quality_scores(read(spark, root, "documents"), labels)
    return scores.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
