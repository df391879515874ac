"""Removal of passages that occur word for word in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tarmac.llm.suffixes import sorted_suffixes, words_at
from tarmac.llm.tables import Columns, map_rows, read, stored

#: Length of the repeated strings, and of the grams that stand for them.
SPAN, GRAM = 50, 24
#: Grams in a span. Of these the one with the smallest hash is the span's anchor.
REACH = SPAN - GRAM + 1
#: A span reaches this far beyond its gram on one side at least.
HALF = (SPAN - GRAM) // 2
CONTEXT = REACH - 1 + SPAN

_BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = [np.uint64(2 * x + 1) for x in np.random.default_rng(8).integers(1 << 60, 1 << 62, 8).tolist()]

_MARK = ArrayType(LongType())


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that a 50-byte string covers which also starts in a smaller doc_id.

    Texts count as UTF-8 and null ones as empty.  Strings are judged on the input, and
    matches never cross documents.  Returns doc_id, kept (the remaining bytes), n_bytes
    (before) and removed, an array of [start, end) pairs.  Repeated rows with one doc_id
    do not remove each other; rows without doc_id are left out.

    Equal strings have equal anchors at equal places.  So only anchors travel, about one
    in fourteen bytes, each with a hash of its context, all bytes that a span around it
    may cover.  A context seen in a smaller doc_id is removed whole.  Where only the
    anchor was seen, the bytes themselves are sorted as suffixes, and spans that agree
    in 50 bytes meet.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    marks = stored(_marks(_anchors(texts)), "anchors")
    covered = marks.where("covered").select(
        "doc_id", F.greatest(F.col("at") - (REACH - 1), F.lit(0)).alias("start"), (F.col("at") + SPAN).alias("end")
    )
    contexts = _contexts(texts, marks.where("NOT covered"))
    repeated = covered.union(_repeated_spans(contexts))
    removed = repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return _cut(texts.join(removed, "doc_id", "left"))


def _combined(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    return (a * _FACTORS[level]) ^ (b + (a >> np.uint64(29)))


def _sliding(values: np.ndarray, choose: np.ufunc, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[: size - width], values[width - size :]) if size < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, and hashes of their grams and of their contexts."""
    if len(text) < SPAN:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = _BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for level in range(4):
        eight = hashes if level == 3 else None
        hashes = _combined(hashes[: -(1 << level)], hashes[1 << level :], level)
    grams = _combined(hashes[: 16 - GRAM], eight[16:], 4)
    grams ^= grams >> np.uint64(32)
    smallest = _sliding(grams, np.minimum, REACH)
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), np.maximum, REACH) == grams)
    low, high = np.maximum(at - REACH + 1, 0), np.minimum(at + SPAN, len(text))
    context = (at - low).astype(np.uint64) * np.uint64(128) + (high - at).astype(np.uint64)
    for step in range(0, CONTEXT, 16):
        context = _combined(context, hashes[np.minimum(low + step, high - 16)], 5)
    return at, grams[at], context


def _anchors(texts: DataFrame) -> DataFrame:
    schema = StructType([StructField(name, LongType()) for name in ("gram", "context", "doc_id")])
    schema = schema.add("at", IntegerType())

    def build():
        def run(rows: Columns) -> Columns:
            found = [anchors(text) for text in rows["text"]]
            return {
                "gram": np.concatenate([gram for _, gram, _ in found]).view(np.int64),
                "context": np.concatenate([context for _, _, context in found]).view(np.int64),
                "doc_id": np.repeat(np.array(rows["doc_id"], np.int64), [len(at) for at, _, _ in found]),
                "at": np.concatenate([at for at, _, _ in found]).astype(np.int32),
            }

        return run

    return map_rows(texts, build, schema)


def _marks(found: DataFrame) -> DataFrame:
    """Anchors whose gram occurs in other documents too, and whether a smaller doc_id holds the whole context.

    Of anchors that are not covered, only the first document of each context is kept,
    and only where the gram has other contexts.
    """
    gram, context = Window.partitionBy("gram"), Window.partitionBy("gram", "context")
    shared = (
        found.withColumns({"first": F.min("doc_id").over(gram), "last": F.max("doc_id").over(gram)})
        .where("first < last")
        .drop("first", "last")
    )
    seen = shared.withColumns(
        {
            "first": F.min("doc_id").over(context),
            "low": F.min("context").over(gram),
            "high": F.max("context").over(gram),
        }
    )
    return seen.where("first < doc_id OR low < high").select(
        "gram", "doc_id", "at", (F.col("first") < F.col("doc_id")).alias("covered")
    )


def _contexts(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The bytes around each open anchor: gram, doc_id, at and context."""
    by_document = marks.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "at")).alias("anchors"))
    schema = StructType(
        [
            StructField("gram", LongType()), StructField("doc_id", LongType()), StructField("at", LongType()),
            StructField("context", BinaryType()),
        ]
    )

    def build():
        def run(rows: Columns) -> Columns:
            out: Columns = {name: [] for name in schema.names}
            for doc_id, text, found in zip(rows["doc_id"], rows["text"], rows["anchors"], strict=True):
                out["doc_id"] += [doc_id] * len(found)
                out["gram"] += [anchor["gram"] for anchor in found]
                out["at"] += [anchor["at"] for anchor in found]
                out["context"] += [text[max(anchor["at"] - REACH + 1, 0) : anchor["at"] + SPAN] for anchor in found]
            return out

        return run

    return map_rows(texts.join(by_document, "doc_id"), build, schema)


def _repeated_spans(contexts: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end) of contexts that also occur in a context with the same gram and a smaller doc_id."""
    schema = StructType([StructField(name, LongType()) for name in ("doc_id", "start", "end")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            changes = np.flatnonzero(grams[1:] != grams[:-1]) + 1
            whole = changes[-1] if len(changes) else 0
            if kept and not len(changes) and kept[-1].column("gram")[-1].as_py() == grams[0]:
                kept.append(batch)
                continue
            yield _spans([*kept, batch.slice(0, whole)], schema)
            kept = [batch.slice(whole)]
        yield _spans(kept, schema)

    keyed = contexts.repartition("gram").sortWithinPartitions("gram")
    return keyed.mapInArrow(run, schema)


def _spans(batches: list[pa.RecordBatch], schema: StructType) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches) if batches else None
    if not table:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=schema.names)
    grams, doc_ids, at = (table[name].to_numpy() for name in ("gram", "doc_id", "at"))
    contexts = table["context"].to_pylist()
    sizes = np.array([len(context) for context in contexts])
    text = np.frombuffer(b"".join(contexts) + bytes(8 + SPAN), np.uint8)
    begins, before = np.cumsum(sizes) - sizes, np.minimum(at, REACH - 1)

    spans = np.maximum(sizes - SPAN + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), spans)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
    left, right = (_met_again(text, begins + before + side, grams) for side in (-HALF, GRAM))
    hopeful = np.where(before[owner] - inside >= HALF, left[owner], right[owner])
    owner, inside = owner[hopeful], inside[hopeful]

    order, group = sorted_suffixes(text, begins[owner] + inside, SPAN)
    owner, inside = owner[order], inside[order]
    first = np.minimum.reduceat(doc_ids[owner], np.flatnonzero(np.r_[True, group[1:] != group[:-1]])) if len(order) else []
    again = np.array(first, np.int64)[group] < doc_ids[owner]
    begin = (at - before)[owner[again]] + inside[again]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[owner[again]]), pa.array(begin), pa.array(begin + SPAN)], names=schema.names
    )


def _met_again(text: np.ndarray, starts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the HALF bytes from each start occur there in another context of the same gram too.

    A span reaches that far beyond its gram on one side at least, so only such spans can repeat.
    """
    starts = np.clip(starts, 0, len(text) - HALF)
    keys = _combined(words_at(text, starts), words_at(text, starts + HALF - 8), 6)
    keys = _combined(keys, grams.view(np.uint64), 7)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = np.r_[False, same] | np.r_[same, False]
    return out


def _cut(texts: DataFrame) -> DataFrame:
    schema = StructType(
        [
            StructField("doc_id", LongType()), StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
            StructField("removed", ArrayType(_MARK)),
        ]
    )

    def build():
        def run(rows: Columns) -> Columns:
            merged = [
                merged_spans(np.array(starts or [], np.int64), np.minimum(ends or [], len(text)).astype(np.int64))
                for starts, ends, text in zip(rows["starts"], rows["ends"], rows["text"], strict=True)
            ]
            kept = []
            for text, spans in zip(rows["text"], merged, strict=True):
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[edges[i] : edges[i + 1]] for i in range(0, len(edges), 2)))
            sizes = [len(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "kept": kept, "n_bytes": sizes, "removed": merged}

        return run

    return map_rows(texts, build, schema)


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Spans as [start, end) pairs in order, joined where they touch or overlap."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]]) if len(starts) else np.empty(0, np.int64)
    return np.stack([starts[new], ends[np.r_[new[1:] - 1, len(ends) - 1]] if len(new) else ends], axis=1).tolist()


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the documents table without repeated passages: sizes and a digest of each text."""
    cut = without_repeats(read(spark, root, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return cut.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
