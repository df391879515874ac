"""Carrier and calendar KPI tables maintained continuously from the flights topic.

The stream applies the silver rules as it goes: flights lacking a required
field are dropped, exact repeats are removed by streaming deduplication (a
replayed message is counted once, however late it arrives), and each flight
is left-joined to the static carrier and airport lookups.  The KPI state
(counts and exact sums) is a streaming aggregation; in complete mode every
batch restates the table, written as a new epoch.  Restarting from the
checkpoint restores both the dedup state and the aggregation state, so no
message is counted twice.

The dedup state holds one entry per distinct flight row and grows with the
log; on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import marts
from tarmac.operators.enrich import silver_flights
from tarmac.plans.message_flow import GOLD_KEYS, GOLD_MEASURES
from tarmac.streaming.bronze import decoded_topic
from tarmac.streaming.sinks import epoch_writer, read_latest_epoch
from tarmac.functions.measures import kpi_state, message_status


def streaming_kpi_table(spark: SparkSession, log, airlines: DataFrame, airports: DataFrame,
                        table: str) -> DataFrame:
    """The streaming DataFrame of one gold table (``GOLD_KEYS`` names them)."""
    flights = decoded_topic(spark, log, "flights")
    silver = silver_flights(flights, airlines, airports)
    keys = GOLD_KEYS[table]
    state = silver.groupBy(*keys).agg(*kpi_state(message_status()))
    return state.select(*keys, *marts.measure_columns(GOLD_MEASURES[table], True))


def start_streaming_kpis(spark: SparkSession, log, airlines: DataFrame, airports: DataFrame, table: str,
                         path: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    w = (streaming_kpi_table(spark, log, airlines, airports, table).writeStream.outputMode("complete")
         .foreachBatch(epoch_writer(path)).option("checkpointLocation", checkpoint)
         .queryName(f"kpi_{table}_{uuid.uuid4().hex[:6]}"))
    w = w.trigger(availableNow=True) if drain else w.trigger(processingTime="30 seconds")
    return w.start()


def read_streaming_kpis(spark: SparkSession, path: str) -> DataFrame:
    return read_latest_epoch(spark, path)
