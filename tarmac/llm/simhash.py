"""Near-duplicate documents by SimHash, found through segments with one bit left open."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.components import connected_components
from tarmac.llm.tables import Columns, map_rows, read, stored

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Groups of fingerprints up to this size are compared side by side, larger ones by growing clusters.
SMALL_GROUP = 32

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's 64-bit fingerprint and the group of near duplicates it belongs to.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; a group is what links connect, named by its smallest
    doc_id.  Texts without a word, null ones included, have fingerprint zero and
    are linked like any other.  Repeated rows are kept.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    schema = StructType([docs.select(F.col("doc_id").cast("long")).schema[0], StructField("bits", LongType())])

    def build():
        def run(rows: Columns) -> Columns:
            prints = np.array([fingerprint(text or "", shingle_words) for text in rows["text"]], np.uint64)
            return {"doc_id": rows["doc_id"], "bits": prints.view(np.int64)}

        return run

    prints = stored(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), build, schema), "fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("bits"), max_bits))
    groups = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    named = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(named, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The bits set in over half of the hashes of a text's word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = b"".join([xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles])
        for column, values in enumerate(np.frombuffer(hashes, np.uint8).reshape(-1, 8).T):
            ones[column * 8 : column * 8 + 8] += np.bincount(values, minlength=256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``max_bits`` bits of each other.

    The bits are cut into so few segments that one of them differs by one bit at
    most in any such pair.  Each fingerprint is indexed once for each of its bits:
    the segment around that bit, with the bit left out.  Rows that meet under a
    key are compared in full.  A close pair need not be returned itself when
    other links connect it, so large groups of near copies give few rows.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [
        ((1 << high) - (1 << low)) & ~(1 << bit)
        for low, high in zip(edges, edges[1:], strict=False)
        for bit in range(low, high)
    ]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    index = prints.select("bits", F.posexplode(F.lit(signed)).alias("variant", "mask")).select(
        "variant", F.col("bits").bitwiseAND(F.col("mask")).alias("segment"), "bits"
    )
    keyed = index.repartition("variant", "segment").sortWithinPartitions("variant", "segment")
    links = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, values in _whole_groups(batches):
            a, b = _links(runs, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return keyed.mapInArrow(run, links).distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group starts and fingerprints of sorted rows; a group that goes on in the next batch waits for it."""
    kept: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        if kept and (rows[:2, 0] == kept[-1][:2, -1]).all() and not len(changes):
            kept.append(rows)
            continue
        last = changes[-1] if len(changes) else 0
        done, kept = [*kept, rows[:, :last]], [rows[:, last:]]
        yield _grouped(np.concatenate(done, axis=1))
    if kept:
        yield _grouped(np.concatenate(kept, axis=1))


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return np.flatnonzero(new), rows[2].view(np.uint64)


def _links(starts: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(np.append(starts, len(values)))
    found = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        found += clusters(values[start : start + size], max_bits)
    ends = np.repeat(np.where(sizes > SMALL_GROUP, 0, starts + sizes), sizes)
    at = np.arange(len(values))
    for apart in range(1, SMALL_GROUP):
        at = at[at + apart < ends[at]]
        if not len(at):
            break
        close = at[np.bitwise_count(values[at] ^ values[at + apart]) <= max_bits]
        found.append((values[close], values[close + apart]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def clusters(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest: each value is linked once, when a cluster first reaches it."""
    links = []
    while len(values):
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            one = reached.pop()
            near = np.bitwise_count(values ^ one) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), one), values[near]))
                reached += list(values[near])
                values = values[~near]
    return links


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of the documents table."""
    return near_duplicate_groups(read(spark, root, "documents"), shingle_words=4, max_bits=4)
