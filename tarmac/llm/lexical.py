"""Ranked lexical search: the best documents for each query text, by grouping documents on the query terms they hold."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tarmac.llm.tables import Columns, map_rows, read, stored

#: Query terms that one pass over the documents looks for; more queries take more passes.
TERMS_AT_ONCE = 200_000
#: Documents scored together.
BLOCK = 8192
#: Documents whose exact scores are computed before the bounds are looked at again.
SCORED_AT_ONCE = 256

#: Bytes of a lower-cased term as they are, all others as spaces: letters, digits and every non-ASCII character.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
_COUNTS = StructType([
    StructField("doc_id", LongType()), StructField("length", LongType()),
    StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType())),
])
_FOUND = StructType([StructField(name, LongType()) for name in ("item", "doc_id", "score")])


def terms_of(text: bytes | str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_TERM_BYTES).split()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, and counts for more the more
    often a document repeats it, less so in long documents.  All scores are
    integers; ties go to the smaller doc_id.  Rows of one item_id form one item
    with all their terms.  Null texts have no terms.  Items and documents without
    an id take no part; each further row of a repeated document is one more document.

    Documents are read once for each ``TERMS_AT_ONCE`` item terms, and only the
    items' own terms of them are stored.  Returns item_id, rank (from 1), doc_id and score.
    """
    parts = [_search(docs, block, k) for block in _item_blocks(items)]
    found = parts[0] if parts else docs.sparkSession.createDataFrame([], _FOUND)
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def _item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, in blocks that hold a bounded number of terms."""
    block: dict[int, set[bytes]] = {}
    held = 0
    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    for row in rows.orderBy("item_id").toLocalIterator():
        if held > TERMS_AT_ONCE and row.item_id not in block:
            yield block
            block, held = {}, 0
        terms = set(terms_of(row.text))
        block.setdefault(row.item_id, set()).update(terms)
        held += len(terms)
    if block:
        yield block


def _search(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """(item, doc_id, score) with at least the ``k`` best documents of each item."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    shared = spark.sparkContext.broadcast(vocabulary)

    def build():
        known = shared.value

        def run(rows: Columns) -> Columns:
            lengths, terms, counts = [], [], []
            for text in rows["text"]:
                words = terms_of(text)
                held = Counter(words)
                common = [(known[word], held[word]) for word in held.keys() & known.keys()]
                lengths.append(len(words))
                terms.append([term for term, _ in common])
                counts.append([count for _, count in common])
            return {"doc_id": rows["doc_id"], "length": lengths, "terms": terms, "counts": counts}

        return run

    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = stored(map_rows(texts, build, _COUNTS), "term-counts")
    total, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros(len(vocabulary), np.int64)
    for term, documents in held_by.items():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * documents + 1)))
    queries = {item: np.array(sorted(vocabulary[term] for term in terms), np.int64) for item, terms in items.items()}
    plan = spark.sparkContext.broadcast((queries, weights, total, length))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, total, length = plan.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = Block(batch.slice(start, BLOCK), weights, total, length)
                for item, terms in queries.items():
                    found = block.best(terms, k, best.get(item))
                    if found is not None:
                        best[item] = found
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=_FOUND.names)

    return counted.where("size(terms) > 0").mapInArrow(scored, _FOUND)


class Block:
    """Term contributions of some documents, held by term."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, total: int, length: int) -> None:
        lengths = rows["length"].to_numpy().astype(np.int64)
        terms = rows["terms"].flatten().to_numpy().astype(np.int64)
        counts = rows["counts"].flatten().to_numpy().astype(np.int64)
        at = np.repeat(np.arange(rows.num_rows), np.diff(rows["terms"].offsets.to_numpy()))
        damping = 8 * (10 + np.array([90 * int(n) * total // length for n in lengths], np.int64))
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + damping[at]))
        order = np.argsort(terms, kind="stable")
        self.ids = rows["doc_id"].to_numpy()
        self._at, self._gains = at[order], gains[order]
        self._starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(
        self, terms: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray] | None
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """The ``k`` best ids and scores of these documents and of those ``known``, or None if nothing changes.

        One bitmap for each term marks the documents that hold it; together they
        give every document the mask of its terms.  Documents with equal masks form
        a group, whose score is at most the sum of its terms' largest
        contributions.  Groups are scored from the highest bound down, until the
        next bound is below the ``k`` th best score.
        """
        spans = [slice(self._starts[term], self._starts[term + 1]) for term in terms]
        spans = [span for span in spans if span.stop > span.start]
        masks = np.zeros((len(self.ids), len(spans) + 63 >> 6), np.uint64)
        for bit, span in enumerate(spans):
            masks[self._at[span], bit >> 6] |= np.uint64(1 << (bit & 63))
        highest = [self._gains[span].max() for span in spans]
        bounds = np.zeros(len(self.ids), np.int64)
        for eight, mask in enumerate(masks.astype("<u8").view(np.uint8).T[: len(spans) + 7 >> 3]):
            bounds += _sums_of_subsets(highest[8 * eight : 8 * eight + 8])[mask]
        ids, scores = known or (np.empty(0, np.int64),) * 2
        last = scores[-1] if len(scores) >= k else 1
        possible = np.flatnonzero(bounds >= last)
        if not len(possible):
            return None
        order = possible[np.lexsort((*masks[possible].T, -bounds[possible]))]
        ends = np.flatnonzero((masks[order[1:]] != masks[order[:-1]]).any(axis=1)) + 1
        ends, done = np.append(ends, len(order)), 0
        while done < len(order) and bounds[order[done]] >= last:
            end = ends[min(np.searchsorted(ends, done + SCORED_AT_ONCE), len(ends) - 1)]
            rows, done = order[done:end], end
            exact = self._scores(spans, rows)
            ids = np.concatenate([ids, self.ids[rows[exact >= last]]])
            scores = np.concatenate([scores, exact[exact >= last]])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            last = scores[-1] if len(scores) >= k else 1
        return ids, scores

    def _scores(self, spans: list[slice], rows: np.ndarray) -> np.ndarray:
        """Exact scores of some documents: what each term contributes, added up."""
        place = np.full(len(self.ids), len(rows))
        place[rows] = np.arange(len(rows))
        scores = np.zeros(len(rows) + 1, np.int64)
        for span in spans:
            scores[place[self._at[span]]] += self._gains[span]
        return scores[:-1]


def _sums_of_subsets(values: list[int]) -> np.ndarray:
    """The sum of the values whose bits are set, for every mask of up to eight bits."""
    sums = np.zeros(1, np.int64)
    for value in values:
        sums = np.concatenate([sums, sums + value])
    return sums


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the documents table for each item of the benchmark table."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), k=10)
