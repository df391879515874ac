"""Runnable jobs over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw tables
(``flights``, ``airlines``, ``airports`` and ``topic_messages`` as Parquet)
and returns the job's result as a DataFrame.  They compose the operators of
:mod:`tarmac.operators`, :mod:`tarmac.plans` and :mod:`tarmac.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import workspace
from tarmac.operators import certainty, clean, connections, drift, effects, enrich, marts, names, quality, reports, risk, rotations
from tarmac.plans import batch_elt as batch_plan
from tarmac.plans import deliveries, fleet, history, maintenance, message_flow
from tarmac.schemas import BRONZE_FLIGHT_SCHEMA, BRONZE_SCHEMAS
from tarmac.sources import csv, tables
from tarmac.sources.messages import decode_messages, encode_messages
from tarmac.sources.topic_log import FileTopicLog
from tarmac.streaming import bronze, dedup, kpis, quarantine


# --- cleaned inputs ---------------------------------------------------------

def cleaned_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned carrier lookup: two-character codes upper-cased, distinct pairs."""
    return clean.clean_airlines(tables.raw_airlines(spark, root))


def cleaned_airports(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned airport lookup: rows with code and coordinates, normalised and typed."""
    return clean.clean_airports(tables.raw_airports(spark, root))


def cleaned_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, strictly typed flights."""
    return clean.clean_flights(tables.raw_flights(spark, root), strict=True)


def cleaned_flights_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights with malformed values turned into NULL."""
    return clean.clean_flights(tables.raw_flights(spark, root), strict=False)


def flights_with_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights whose required fields are present."""
    return clean.filter_required_fields(tables.raw_flights(spark, root))


def flights_with_valid_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights whose airport codes are three letters."""
    return clean.filter_iata_codes(tables.raw_flights(spark, root))


def distinct_raw_flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights without exact repeats."""
    return clean.dedupe_rows(tables.raw_flights(spark, root))


# --- enrichment -------------------------------------------------------------

def flights_with_airline(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights with the carrier name."""
    return enrich.join_airline(cleaned_flights(spark, root), cleaned_airlines(spark, root))


def flights_with_origin_airport(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights with origin airport attributes."""
    return enrich.join_origin_airport(cleaned_flights(spark, root), cleaned_airports(spark, root))


# --- KPI tables ---------------------------------------------------------------

def airline_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-carrier KPIs."""
    return marts.airline_performance(cleaned_flights(spark, root), cleaned_airlines(spark, root))


def airport_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-origin-airport KPIs."""
    return marts.airport_delay_summary(cleaned_flights(spark, root), cleaned_airports(spark, root))


def delay_by_month_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per month and weekday delay and cancellation figures."""
    return marts.delay_by_month_weekday(cleaned_flights(spark, root))


def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-route KPIs."""
    return marts.route_delay_summary(cleaned_flights(spark, root))


def monthly_airline_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per carrier."""
    return marts.monthly_airline_trend(cleaned_flights(spark, root))


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per-carrier delay minutes by cause."""
    return marts.delay_cause_breakdown(cleaned_flights(spark, root))


def cancellation_reason_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled flights per carrier and reason."""
    return marts.cancellation_reason_by_airline(cleaned_flights(spark, root))


def diversion_summary_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Diverted flights per carrier, and how many of them the on-time rule counts as on time."""
    return marts.diversion_summary_by_airline(cleaned_flights(spark, root))


def approx_distinct_tails_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per carrier."""
    return marts.approx_distinct_tails_by_airline(cleaned_flights(spark, root))


def approx_delay_quantiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile arrival delay per carrier."""
    return marts.approx_delay_quantiles_by_airline(cleaned_flights(spark, root))


# --- reports ------------------------------------------------------------------

def top_airlines_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Ten carriers with the worst mean arrival delay."""
    return reports.top_airlines_by_delay(airline_performance(spark, root))


def contract_top_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The published consumer top-ten query."""
    return reports.contract_top_airlines(airline_performance(spark, root))


def top_airports_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Twenty origin airports with the worst mean departure delay."""
    return reports.top_airports_by_delay(airport_delay_summary(spark, root))


def delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Month x weekday heatmap cells in calendar order."""
    return reports.delay_heatmap(delay_by_month_weekday(spark, root))


def airline_ranking(spark: SparkSession, root: str, nulls_first: bool = False) -> DataFrame:
    """All carriers ranked by mean arrival delay."""
    return reports.airline_ranking(airline_performance(spark, root), nulls_first=nulls_first)


def airport_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All origin airports ranked by mean departure delay."""
    return reports.airport_ranking(airport_delay_summary(spark, root))


def airline_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked by mean arrival delay within each month."""
    return reports.airline_monthly_rank(monthly_airline_trend(spark, root))


# --- quality --------------------------------------------------------------------

def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three raw tables."""
    return quality.row_counts({
        "raw.airlines": tables.raw_airlines(spark, root),
        "raw.airports": tables.raw_airports(spark, root),
        "raw.flights": tables.raw_flights(spark, root),
    })


def cleaned_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three cleaned tables."""
    return quality.row_counts({
        "cleaned.airlines": cleaned_airlines(spark, root),
        "cleaned.airports": cleaned_airports(spark, root),
        "cleaned.flights": cleaned_flights(spark, root),
    })


def airline_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Carrier codes held twice, or NULL, in the cleaned lookup."""
    return quality.key_violations(cleaned_airlines(spark, root))


def airport_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes held twice, or NULL, in the cleaned lookup."""
    return quality.key_violations(cleaned_airports(spark, root))


def null_flight_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Sanity count of cleaned flights without a flight date."""
    return quality.null_flight_date_check(cleaned_flights(spark, root))


def non_iata_origin_check(spark: SparkSession, root: str) -> DataFrame:
    """Sanity count of cleaned flights whose origin code is not three characters."""
    return quality.non_iata_origin_check(cleaned_flights(spark, root))


def row_count_metric(spark: SparkSession, root: str, min_rows: int = quality.DEFAULT_MIN_ROWS) -> DataFrame:
    """Quality metric: cleaned flight rows against a minimum."""
    return quality.row_count_metric(cleaned_flights(spark, root), min_rows)


def flight_date_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Quality metric: share of cleaned flights with a flight date."""
    return quality.flight_date_completeness(cleaned_flights(spark, root))


def iata_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Quality metric: share of distinct codes in the carrier KPI table."""
    return quality.iata_uniqueness(airline_performance(spark, root))


def iata_rejection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Quality metric: share of raw flights with an untrimmed airport code that is not three letters."""
    return quality.iata_rejection_rate(tables.raw_flights(spark, root))


def departure_delay_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Quality metric: share of operated flights with a departure delay."""
    return quality.departure_delay_completeness(cleaned_flights(spark, root))


def quality_report(spark: SparkSession, root: str, min_rows: int = quality.DEFAULT_MIN_ROWS) -> DataFrame:
    """The five declared quality metrics with thresholds and pass flags."""
    return quality.quality_report_single_pass(cleaned_flights(spark, root), cleaned_airlines(spark, root),
                                              tables.raw_flights(spark, root), min_rows)


def cancelled_without_delay(spark: SparkSession, root: str) -> DataFrame:
    """Data-risk probe: raw cancelled flights with a missing or empty arrival delay."""
    return quality.cancelled_without_delay(tables.raw_flights(spark, root))


def numeric_origin_codes(spark: SparkSession, root: str) -> DataFrame:
    """Data-risk probe: raw origins not three characters long or holding a digit."""
    return quality.numeric_origin_codes(tables.raw_flights(spark, root))


def cancellation_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data-risk probe: frequency of each raw cancellation reason text."""
    return quality.cancellation_reason_counts(tables.raw_flights(spark, root))


def duplicate_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repetition in the raw flight rows."""
    return quality.duplicate_flight_rows(tables.raw_flights(spark, root))


def unmatched_dimension_codes(spark: SparkSession, root: str) -> DataFrame:
    """Flight codes with no lookup entry, with their flight counts."""
    return quality.unmatched_dimension_codes(cleaned_flights(spark, root), cleaned_airlines(spark, root),
                                             cleaned_airports(spark, root))


def late_messages_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-order send times per topic partition of the message log."""
    return quality.late_messages_by_partition(tables.read_table(spark, root, "topic_messages"))


def contract_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared gold contract, per table and check.

    The three tables come from one aggregation of the flights, kept while they are checked.
    """
    state, gold = batch_plan.gold_tables(cleaned_flights(spark, root), cleaned_airlines(spark, root),
                                         cleaned_airports(spark, root))
    path = f"{workspace.new_run_dir(spark, 'contract_conformance')}/gold"
    state.persist()
    try:
        for name, table in gold.items():
            table.write.parquet(f"{path}/{name}")
    finally:
        state.unpersist()
    return quality.contract_conformance({name: spark.read.parquet(f"{path}/{name}") for name in gold})


def late_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered flight rows dated earlier than rows loaded before them."""
    return quality.late_flight_rows(tables.read_table(spark, root, "flight_deliveries"))


def rejected_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set rejected raw flight rows aside with the reasons, load the rest; returns the rejected rows."""
    run = workspace.new_run_dir(spark, "rejected_flight_rows")
    raw = tables.raw_flights(spark, root)
    clean.rejected_flights(raw).write.parquet(f"{run}/quarantine")
    clean.clean_accepted_flights(raw).write.parquet(f"{run}/flights")
    return spark.read.parquet(f"{run}/quarantine")


def inbound_delay_effect(spark: SparkSession, root: str) -> DataFrame:
    """How late inbound aircraft delay the next departure, per carrier."""
    return marts.inbound_delay_effect(cleaned_flights(spark, root))


def late_arrival_risk(spark: SparkSession, root: str) -> DataFrame:
    """Predicted risk of a late arrival for every fifth day, learned from the other days' flights."""
    flights = cleaned_flights(spark, root).where("NOT cancelled")
    held_out = F.coalesce(F.col("day") % 5 == 0, F.lit(False))
    path = f"{workspace.new_run_dir(spark, 'late_arrival_risk')}/rates"
    risk.late_rates(flights.where(~held_out)).write.parquet(path)
    return risk.late_risk(flights.where(held_out), spark.read.parquet(path))


def fleet_flights(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights of the fleet whose aircraft are followed day by day."""
    return clean.clean_flights(tables.read_table(spark, root, "fleet_flights"))


def delay_chain_sources(spark: SparkSession, root: str) -> DataFrame:
    """Airports where chains of late flights begin."""
    return rotations.delay_chain_sources(fleet_flights(spark, root))


def aircraft_on_ground_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest minute on the ground of each airport and date."""
    path = f"{workspace.new_run_dir(spark, 'aircraft_on_ground')}/stays"
    rotations.ground_stays(fleet_flights(spark, root)).write.parquet(path)
    return rotations.ground_peaks(spark.read.parquet(path))


def broken_connections(spark: SparkSession, root: str) -> DataFrame:
    """Connections offered and broken at each airport."""
    return connections.broken_connections(fleet_flights(spark, root))


def airline_performance_as_named(spark: SparkSession, root: str) -> DataFrame:
    """Carrier KPIs under the names the carriers had on the days of the flights."""
    return names.airline_performance_as_named(cleaned_flights(spark, root), tables.read_table(spark, root, "carrier_names"))


def delay_rank_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Delay ranks of carriers and airports, and how far chance could move them."""
    return certainty.delay_rank_ranges(cleaned_flights(spark, root))


def adjusted_delay_effects(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that each carrier, airport and month adds to arrival delays, adjusted for the others."""
    path = workspace.new_run_dir(spark, "adjusted_delay_effects")
    effects.shared_flights(cleaned_flights(spark, root)).write.parquet(path)
    return effects.adjusted_delay_effects(spark.read.parquet(path))


def delivery_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of delays and flight times from each delivery to the next."""
    delivered = tables.read_table(spark, root, "flight_deliveries")
    path = f"{workspace.new_run_dir(spark, 'delivery_drift')}/value_counts"
    drift.value_counts(clean.clean_flights(delivered, carried=["delivery_no"])).write.parquet(path)
    return drift.delivery_drift(spark.read.parquet(path))


def fleet_size_by_period(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add each delivery's flights to the fleet summaries under ``store``; returns the fleet sizes they give."""
    store = store or workspace.new_run_dir(spark, "fleet_size_by_period")
    delivered = tables.read_table(spark, root, "flight_deliveries")
    for (number,) in delivered.select("delivery_no").distinct().orderBy("delivery_no").collect():
        fleet.add_flights(spark, store, clean.clean_flights(delivered.where(F.col("delivery_no") == number)))
    return fleet.fleet_size_by_period(spark, store)


# --- message flow -----------------------------------------------------------------

def given_log(root: str) -> FileTopicLog:
    """The topic log stored with the raw tables (``topic_messages.parquet``)."""
    return FileTopicLog(f"{root}/topic_messages.parque[t]")


def bronze_batch(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Bronze rows of the three topics decoded from the log as a batch.

    Gives the same rows as draining the bronze streams; jobs that only need
    bronze as an input use it to skip stream start-up.  The lookups, which joins
    count and then broadcast, are stored first, so each topic is read once.
    """
    log, run = given_log(root), workspace.new_run_dir(spark, "bronze_lookups")
    rows = {t: decode_messages(log.read(spark, t), s) for t, s in BRONZE_SCHEMAS.items()}
    for lookup in ("airlines", "airports"):
        rows[lookup].write.parquet(f"{run}/{lookup}")
        rows[lookup] = spark.read.schema(BRONZE_SCHEMAS[lookup]).parquet(f"{run}/{lookup}")
    return rows


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver flights over the whole log."""
    return message_flow.silver_from_bronze(bronze_batch(spark, root))


def encode_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message key and JSON value for every raw flight row."""
    return encode_messages(tables.raw_flights(spark, root), "flight_number")


def decode_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Flight messages of the log decoded into typed columns, with partition and offset."""
    return decode_messages(given_log(root).read(spark, "flights"), BRONZE_FLIGHT_SCHEMA,
                           keep=("partition_no", "msg_offset"))


def _bronze_stream(spark: SparkSession, root: str, topic: str) -> DataFrame:
    run = workspace.new_run_dir(spark, f"bronze_{topic}")
    return bronze.stream_to_bronze(spark, given_log(root), topic, bronze.BronzeTarget.under(run, topic))


def bronze_flights_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the flights topic into a new bronze dataset and return it."""
    return _bronze_stream(spark, root, "flights")


def bronze_airlines_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the airlines topic into a new bronze dataset and return it."""
    return _bronze_stream(spark, root, "airlines")


def bronze_airports_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the airports topic into a new bronze dataset and return it."""
    return _bronze_stream(spark, root, "airports")


def bronze_full_replay(spark: SparkSession, root: str) -> DataFrame:
    """Run the flights bronze stream, then replay it from the earliest offset into a new generation."""
    bronze_root = workspace.new_run_dir(spark, "bronze_replay")
    log = given_log(root)
    first = bronze.BronzeTarget.under(bronze.new_generation(bronze_root), "flights")
    bronze.stream_to_bronze(spark, log, "flights", first)
    _, replayed = bronze.replay_to_bronze(spark, log, "flights", bronze_root)
    return replayed


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream the three topics to bronze, build silver, write it (overwrite) and return it."""
    run = workspace.new_run_dir(spark, "bronze_to_silver")
    tables_ = message_flow.stream_all_to_bronze(spark, given_log(root), message_flow.bronze_targets(run))
    path = f"{run}/silver"
    message_flow.write_overwrite(message_flow.silver_from_bronze(tables_), path)
    return spark.read.parquet(path)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a value in every one of the 38 columns."""
    b = bronze_batch(spark, root)
    return enrich.complete_silver_flights(b["flights"], b["airlines"], b["airports"])


def silver_airline_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-carrier KPIs of the silver table."""
    return marts.silver_airline_performance(silver(spark, root))


def silver_airport_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-origin-airport KPIs of the silver table."""
    return marts.silver_airport_delay_summary(silver(spark, root))


def silver_delay_by_month_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per month and weekday figures of the silver table."""
    return marts.silver_delay_by_month_weekday(silver(spark, root))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write the three gold tables of the message flow from silver; report their sizes."""
    run = workspace.new_run_dir(spark, "silver_to_gold")
    message_flow.write_overwrite(silver(spark, root), f"{run}/silver")
    return message_flow.build_gold(spark, spark.read.parquet(f"{run}/silver"), f"{run}/gold")


def streaming_elt(spark: SparkSession, root: str) -> DataFrame:
    """Run the message ELT end to end over the log; report rows per written dataset."""
    return message_flow.streaming_elt(spark, given_log(root), workspace.new_run_dir(spark, "streaming_elt"))


def publish_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw rows as messages to a new file-backed topic log; messages per topic."""
    log = FileTopicLog(f"{workspace.new_run_dir(spark, 'publish_topics')}/log")
    return message_flow.publish_topics(log, tables.raw_flights(spark, root), tables.raw_airlines(spark, root),
                                       tables.raw_airports(spark, root))


def _streaming_kpis(spark: SparkSession, root: str, table: str) -> DataFrame:
    run = workspace.new_run_dir(spark, f"streaming_{table}")
    b = bronze_batch(spark, root)
    bronze.await_all([kpis.start_streaming_kpis(spark, given_log(root), b["airlines"], b["airports"], table,
                                                f"{run}/table", f"{run}/checkpoint")])
    return kpis.read_streaming_kpis(spark, f"{run}/table")


def streaming_airline_performance(spark: SparkSession, root: str) -> DataFrame:
    """Carrier KPIs maintained by a stream over the flights topic."""
    return _streaming_kpis(spark, root, "airline_performance")


def streaming_delay_by_month_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Month x weekday figures maintained by a stream over the flights topic."""
    return _streaming_kpis(spark, root, "delay_by_month_weekday")


def stream_dedup_replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """First copy of every flight message, kept by a stream over the log."""
    run = workspace.new_run_dir(spark, "stream_dedup")
    bronze.await_all([dedup.start_dedup_stream(spark, given_log(root), f"{run}/changes", f"{run}/checkpoint")])
    return dedup.read_first_copies(spark, f"{run}/changes")


def quarantine_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log, quarantining undecodable messages and passing the rest to bronze."""
    run = workspace.new_run_dir(spark, "quarantine")
    log = given_log(root)
    queries = [quarantine.start_quarantine(spark, log, f"{run}/quarantine", f"{run}/quarantine_checkpoint")]
    queries += [quarantine.start_clean_bronze(spark, log, t, bronze.BronzeTarget.under(f"{run}/bronze", t))
                for t in ("flights", "airlines", "airports")]
    bronze.await_all(queries)
    return quarantine.read_quarantine(spark, f"{run}/quarantine")


# --- batch ELT and maintenance ----------------------------------------------------------

def batch_elt(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the batch ELT into the layer databases; rows per written table.

    Tables lie under ``output``, by default a fixed folder in the session's shared
    folder, so that each run replaces the last one's.
    """
    output = output or f"{workspace.shared_root(spark)}/tarmac-warehouse"
    return batch_plan.run_batch_elt(spark, tables.raw_flights(spark, root), tables.raw_airlines(spark, root),
                                    tables.raw_airports(spark, root), output)


def csv_to_gold(spark: SparkSession, flights: str, airlines: str, airports: str, output: str) -> DataFrame:
    """Run the batch ELT from three CSV files into tables under ``output``; returns the carrier KPIs."""
    batch_plan.run_batch_elt(spark, csv.load_raw_flights_csv(spark, flights), csv.load_raw_airlines_csv(spark, airlines),
                             csv.load_raw_airports_csv(spark, airports), output)
    return spark.read.parquet(f"{output}/gold.db/airline_performance")


def publish_to_gold(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the raw rows to topics under ``output`` and process these to gold; returns the carrier KPIs."""
    output = output or workspace.new_run_dir(spark, "publish_to_gold")
    return message_flow.publish_to_gold(spark, FileTopicLog(f"{output}/log"), tables.raw_flights(spark, root),
                                        tables.raw_airlines(spark, root), tables.raw_airports(spark, root), output)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ELT, then list every table of its layers with its row count."""
    batch_elt(spark, root).collect()
    return batch_plan.table_inventory(spark)


def cleaned_flights_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned flights partitioned by year and month; rows per partition."""
    path = f"{workspace.new_run_dir(spark, 'cleaned_flights_by_month')}/flights"
    return maintenance.write_partitioned_by_month(cleaned_flights(spark, root), path)


def incremental_gold_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build carrier KPIs from months 1-6, merge the other months in, return the table."""
    store = workspace.new_run_dir(spark, "carrier_kpi_store")
    flights = cleaned_flights(spark, root)
    first_half = F.coalesce(F.col("month").between(1, 6), F.lit(False))
    version = maintenance.start_carrier_store(flights.where(first_half), store)
    version = maintenance.merge_carrier_batch(spark, store, version, flights.where(~first_half))
    return maintenance.carrier_table(spark, store, version, cleaned_airlines(spark, root))


def airline_performance_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the carrier KPI table of every delivery to the history under ``store``; returns the history."""
    store = store or workspace.new_run_dir(spark, "airline_performance_history")
    return history.add_deliveries(spark, store, tables.read_table(spark, root, "flight_deliveries"),
                                  cleaned_airlines(spark, root))


def deliveries_to_gold(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take in the monthly deliveries of flights one by one, publishing gold tables under ``store`` after each."""
    store = store or workspace.new_run_dir(spark, "deliveries_to_gold")
    return deliveries.take_in_all(spark, store, tables.read_table(spark, root, "flight_deliveries"),
                                  cleaned_airlines(spark, root), cleaned_airports(spark, root))


def flow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Total flights per carrier under the batch rules and the message rules, side by side."""
    return maintenance.flow_reconciliation(tables.raw_flights(spark, root), tables.raw_airlines(spark, root),
                                           tables.raw_airports(spark, root))
