"""Packing of documents into training sequences by vector best fit."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.tables import read, stored
from tarmac.llm.tokens import default_tokenizer, token_pieces

MAX_TOKENS = 4096
END_ID = 1
#: Weights of the unused share of tokens, documents and attention when bins are compared.
WEIGHTS = (1.0, 0.001, 0.001)


class Capacity(NamedTuple):
    """What one sequence holds: tokens, documents, and attention cost (the sum of squared lengths)."""

    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS
    attention: int = MAX_TOKENS**2


class Slots(NamedTuple):
    """Places for the pieces of one length, by rank: rank first + i goes to sequence + i, at the offset."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def packed(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with the sequence each one goes to and its offset there, as few sequences as best fit finds.

    ``pieces`` has a column ``length``, from 1 to ``capacity.tokens``; other columns
    are kept, but for ``sequence_id`` and ``offset``, which are set here.  What a piece takes
    of every capacity depends on its length alone.  So the plan is made for the counts
    of each length, a table no longer than ``capacity.tokens`` however many pieces
    there are, and each piece finds its own place by its rank among its equals.
    An empty table gives an empty result.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in pieces.columns if name not in ("sequence_id", "offset")))
    ranked = stored(_ranked(pieces.select("length", row.alias("piece"))), "pieces")
    held = ranked.groupBy("task", "length").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("task", "length", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("from"))
    totals = held.groupBy("length").agg(F.sum("held").alias("count")).orderBy(F.desc("length")).collect()
    slots = best_fit([(row["length"], row["count"]) for row in totals], capacity)
    placed = ranked.join(starts, ["task", "length"]).withColumn("rank", F.col("from") + F.col("place"))
    return _placed(placed.select("length", "piece", "rank"), slots).select("piece.*", "sequence_id", "offset")


def best_fit(counts: list[tuple[int, int]], capacity: Capacity) -> Slots:
    """Places for all pieces, given as (length, count) with the longest first.

    Bins with the same content are kept as one entry with a multiplicity.  Each
    length goes to the open bins that it leaves with the smallest weighted norm of
    unused capacity, as often as it fits, and to new bins when no open one can
    take it under every constraint.
    """
    whole, weights = np.array(capacity, np.int64), np.array(WEIGHTS)
    left, bins = np.empty((0, 3), np.int64), np.empty((0, 2), np.int64)  # bins: first sequence, how many
    slots, opened = [], 0
    for length, count in counts:
        need, rank = np.array([length, 1, length * length]), 0
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence")
        while rank < count:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                unused = (((left[fits] - need) / whole) ** 2 * weights).sum(axis=1)
                chosen = fits[unused.argmin()]
            else:
                chosen = len(bins)
                left = np.concatenate([left, whole[None]])
                bins = np.concatenate([bins, [[opened, count - rank]]])
            each = min(int((left[chosen] // need).min()), count - rank)
            taken = min(int(bins[chosen, 1]), (count - rank) // each)
            sequence, offset = int(bins[chosen, 0]), int(whole[0] - left[chosen, 0])
            for copy in range(each):
                slots.append((length, rank + copy * taken, sequence, offset + copy * length))
            rank += each * taken
            rest = [] if len(fits) == 0 or taken == bins[chosen, 1] else [(sequence + taken, bins[chosen, 1] - taken)]
            opened = max(opened, sequence + taken)
            if rest:
                left = np.concatenate([left, left[chosen][None]])
                bins = np.concatenate([bins, rest])
            left[chosen] -= each * need
            bins[chosen] = sequence, taken
            open_still = left[:, 0] > 0
            left, bins = left[open_still], bins[open_still]
    return Slots(*np.array(slots, np.int64).reshape(-1, 4).T)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Each piece with its task and its place among the task's pieces of the same length."""
    schema = StructType([*pieces.schema, StructField("task", LongType()), StructField("place", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            places = []
            for length in lengths:
                places.append(seen.get(length, 0))
                seen[length] = places[-1] + 1
            added = [pa.array([task] * len(lengths), pa.int64()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema=arrow)

    return pieces.mapInArrow(run, schema)


def _placed(pieces: DataFrame, slots: Slots) -> DataFrame:
    kept = [field for field in pieces.schema if field.name != "rank"]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)
    order = np.lexsort((slots.first, slots.length))
    slots = Slots(*(column[order] for column in slots))
    bounds = {int(length): (int(at), int(at + n)) for length, at, n in zip(*_runs(slots.length), strict=True)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            slot = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                low, high = bounds[int(length)]
                equal = lengths == length
                slot[equal] = low + np.searchsorted(slots.first[low:high], ranks[equal], side="right") - 1
            added = [pa.array(slots.sequence[slot] + ranks - slots.first[slot]), pa.array(slots.offset[slot])]
            columns = [batch.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays([*columns, *added], schema=arrow)

    return pieces.mapInArrow(run, schema)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(values, return_index=True, return_counts=True)


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document's pieces in sequences of up to 4096 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, tokenizer_file, MAX_TOKENS, END_ID)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed_documents(read(spark, root, "documents"), tokenizer_file or default_tokenizer())
