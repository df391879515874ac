"""The language of a text: the one whose dictionary compresses it best."""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from tarmac.llm.compression import DictionarySizes, raw_dictionary
from tarmac.llm.labelled import fold, labelled_sample
from tarmac.llm.tables import Columns, map_rows, read

DICTIONARY_BYTES = 32 << 10
PIECE_BYTES = 200
WINDOW_BYTES = 2048
LEVEL = 6
#: Documents of each language that the dictionaries are made of.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
#: How fast confidence grows with the difference in compressed bytes for each byte of text.
SHARPNESS = 60.0

#: Words are letters with the marks that belong to them, such as vowel signs.
_OTHER_THAN_LETTERS, _LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")
#: Difference of the two best languages, in compressed bytes for each byte of text, below which a text is rejected.
MIN_MARGIN = 0.005


def languages(
    docs: DataFrame, labels: DataFrame, min_margin: float = MIN_MARGIN, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> DataFrame:
    """The language of each text: doc_id, lang_pred, score (the confidence from 0 to 1) and rejected.

    ``labels`` holds doc_id and label, the languages to learn.  A text is
    undetermined, with score zero, if it is null or has no letter.  It is rejected if
    it is undetermined, or if its best two languages differ by less than
    ``min_margin`` compressed bytes for each byte; ``lang_pred`` still names the best.
    Ties go to the language first in alphabetical order.  Without any label every
    text is undetermined.
    """
    sample = labelled_sample(docs, labels, sample_per_language)
    return identified(docs, learned(sample.toLocalIterator()), min_margin)


def learned(sample) -> dict[str, bytes]:
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda row: row.doc_id):
        texts.setdefault(row.label, []).append(letters(row.text))
    return {lang: raw_dictionary(texts[lang], DICTIONARY_BYTES, PIECE_BYTES) for lang in sorted(texts)}


def letters(text: str) -> str:
    """The words of a text in lower case, without digits and signs, which no language owns."""
    return _OTHER_THAN_LETTERS.sub(" ", text.lower()).strip() if _LETTER.search(text) else ""


def identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float) -> DataFrame:
    names = list(dictionaries)
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("lang_pred", StringType()), StructField("score", DoubleType()),
         StructField("rejected", BooleanType())]
    )

    def build():
        sizes = DictionarySizes([dictionaries[name] for name in names], WINDOW_BYTES, LEVEL)

        def one(text: str) -> tuple[str, float, bool]:
            words = letters(text)
            if not words or not names:
                return UNDETERMINED, 0.0, True
            ratios = sizes.ratios(words)
            best, second = ratios.argmin(), np.partition(np.append(ratios, np.inf), 1)[1]
            score = float(1 / np.exp(SHARPNESS * (ratios[best] - ratios)).sum())
            return names[best], score, bool(second - ratios[best] < min_margin)

        def run(rows: Columns) -> Columns:
            found = [one(text or "") for text in rows["text"]]
            return {"doc_id": rows["doc_id"]} | {
                name: [row[i] for row in found] for i, name in enumerate(("lang_pred", "score", "rejected"))}

        return run

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the documents table; a third of the documents is held out of training."""
    docs = read(spark, root, "documents")
    found = languages(docs, docs.select("doc_id", F.col("lang").alias("label")).where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
