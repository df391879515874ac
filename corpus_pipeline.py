"""A training corpus from raw documents: clean, free of near copies and benchmark text, redacted and packed.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables.  All but the last return documents with the
columns they came with.  Rows without a doc_id are left out by the first stage that
removes documents.  Rows that share a doc_id count as one document: all of them go,
or one stays.  Null and empty texts are kept as documents without words, and empty
tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, packing, personal, simhash, tables, tokens, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels table, does not reject."""
    labels = tables.read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _without(docs, toxicity.toxicity_scores(docs, labels).where("score >= 0.5"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    kept = _without(docs, groups.where("doc_id != component_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    one_each = tables.stored(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "repeated-documents")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(one_each)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return _without(docs, contamination.contained_items(docs, tables.read(spark, sf_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, and their length where they carry it."""
    clean = personal.redacted(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its training sequence and its place there."""
    return packing.packed_documents(docs, tokens.default_tokenizer())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table through all stages; what each stage keeps is written before the next one reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
