"""Data-quality checks, metrics and data-risk probes.

Every check is a single aggregation over its input (conditional counts in
one pass), so it costs one scan however many conditions it tests.  Metrics
divide with ``try_divide``: an empty input gives a NULL metric, which fails
its threshold instead of raising.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import date_from_parts
from tarmac.functions.measures import cleaned_status, kpi_state
from tarmac.functions.numbers import parse_int
from tarmac.functions.rounding import rounded_pct
from tarmac.functions.text import THREE_LETTER_CODE
from tarmac.operators import clean, marts
from tarmac.operators.lookups import unique_lookup

DEFAULT_MIN_ROWS = 5_000_000


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, in one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def key_violations(lookup: DataFrame, key: str = "iata_code") -> DataFrame:
    """Key values held by more than one row, or NULL, with their row count n."""
    counts = lookup.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col(key).isNull())


def _check(name: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(count.alias("count")).select(F.lit(name).alias("check_name"), "count")


def null_flight_date_check(flights: DataFrame) -> DataFrame:
    return _check("flights with NULL flight_date", F.count_if(F.col("flight_date").isNull()), flights)


def non_iata_origin_check(flights: DataFrame) -> DataFrame:
    return _check("flights with non-IATA origin_airport",
                  F.count_if(F.length("origin_airport") != 3), flights)


def _passed(value: Column, comparison: str, threshold) -> Column:
    t = F.lit(threshold)
    cmp = {">": value > t, "<": value < t, "=": value == t}[comparison]
    return F.coalesce(cmp, F.lit(False))


def row_count_metric(flights: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    n = F.count(F.lit(1))
    return flights.agg(n.alias("row_count")).select("row_count", _passed(F.col("row_count"), ">", min_rows).alias("passed"))


def flight_date_completeness(flights: DataFrame) -> DataFrame:
    pct = rounded_pct(F.count("flight_date"), F.count(F.lit(1)))
    return flights.agg(pct.alias("flight_date_completeness_pct")).select(
        "flight_date_completeness_pct", _passed(F.col("flight_date_completeness_pct"), ">", 99.9).alias("passed"))


def iata_uniqueness(performance: DataFrame) -> DataFrame:
    pct = rounded_pct(F.count_distinct("iata_code"), F.count(F.lit(1)))
    return performance.agg(pct.alias("iata_uniqueness_pct")).select(
        "iata_uniqueness_pct", _passed(F.col("iata_uniqueness_pct"), "=", 100.0).alias("passed"))


def rejected_code(c: str) -> Column:
    """Raw code text (untrimmed) that is not three letters A-Z; NULL counts as not rejected."""
    return F.coalesce(~F.col(c).rlike(THREE_LETTER_CODE), F.lit(False))


def iata_rejection_rate(raw_flights: DataFrame) -> DataFrame:
    bad = rejected_code("origin_airport") | rejected_code("destination_airport")
    pct = rounded_pct(F.count_if(bad), F.count(F.lit(1)))
    return raw_flights.agg(pct.alias("rejection_rate_pct")).select(
        "rejection_rate_pct", _passed(F.col("rejection_rate_pct"), "<", 1.0).alias("passed"))


def departure_delay_completeness(flights: DataFrame) -> DataFrame:
    operated = ~F.col("cancelled")
    pct = rounded_pct(F.count_if(operated & F.col("departure_delay").isNotNull()), F.count_if(operated))
    return flights.agg(pct.alias("departure_delay_completeness_pct")).select(
        "departure_delay_completeness_pct",
        _passed(F.col("departure_delay_completeness_pct"), ">", 99.0).alias("passed"))


def quality_report(flights: DataFrame, performance: DataFrame, raw_flights: DataFrame,
                   min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """The five declared metrics with value, comparison, threshold and pass flag.

    The three metrics over cleaned flights share one aggregation.  A failed
    metric never stops the report.
    """
    operated = ~F.col("cancelled")
    n = F.count(F.lit(1))
    cleaned = flights.agg(
        n.cast("double").alias("row_count"),
        rounded_pct(F.count("flight_date"), n).alias("flight_date_completeness_pct"),
        rounded_pct(F.count_if(operated & F.col("departure_delay").isNotNull()), F.count_if(operated))
        .alias("departure_delay_completeness_pct"),
    )
    cleaned_rows = cleaned.select(F.expr(
        "stack(3, 'row_count', row_count, 'flight_date_completeness_pct', flight_date_completeness_pct, "
        "'departure_delay_completeness_pct', departure_delay_completeness_pct) AS (metric, value)"))
    uniq = iata_uniqueness(performance).select(F.lit("iata_uniqueness_pct").alias("metric"),
                                               F.col("iata_uniqueness_pct").alias("value"))
    rej = iata_rejection_rate(raw_flights).select(F.lit("rejection_rate_pct").alias("metric"),
                                                  F.col("rejection_rate_pct").alias("value"))
    return _with_thresholds(cleaned_rows.unionByName(uniq).unionByName(rej), min_rows)


def quality_report_single_pass(flights: DataFrame, airlines: DataFrame, raw_flights: DataFrame,
                               min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """The five metrics with one aggregation over the cleaned flights.

    The carrier KPI table has one row per carrier code of the cleaned
    flights (its lookup must have unique codes, checked here as in the KPI
    build), so its uniqueness metric, the row count and both completeness
    metrics all follow from per-carrier counts.  Those counts come from one
    partial-aggregated shuffle instead of a second pass over the flights.
    """
    unique_lookup(airlines.select("iata_code"), "iata_code", "cleaned airlines")
    per_code = flights.groupBy(F.col("airline").alias("iata_code")).agg(
        *kpi_state(cleaned_status()), F.count("flight_date").alias("dated_flights"))
    totals = per_code.agg(
        F.sum("total_flights").cast("double").alias("row_count"),
        rounded_pct(F.sum("dated_flights"), F.sum("total_flights")).alias("flight_date_completeness_pct"),
        rounded_pct(F.sum("dep_delay_n"), F.sum("operated_flights")).alias("departure_delay_completeness_pct"),
        rounded_pct(F.count_distinct("iata_code"), F.count(F.lit(1))).alias("iata_uniqueness_pct"),
    )
    cleaned_rows = totals.select(F.expr(
        "stack(4, 'row_count', coalesce(row_count, 0D), 'flight_date_completeness_pct', flight_date_completeness_pct, "
        "'iata_uniqueness_pct', iata_uniqueness_pct, "
        "'departure_delay_completeness_pct', departure_delay_completeness_pct) AS (metric, value)"))
    rej = iata_rejection_rate(raw_flights).select(F.lit("rejection_rate_pct").alias("metric"),
                                                  F.col("rejection_rate_pct").alias("value"))
    return _with_thresholds(cleaned_rows.unionByName(rej), min_rows)


def _with_thresholds(values: DataFrame, min_rows: int) -> DataFrame:
    spec = {
        "row_count": (">", float(min_rows)),
        "flight_date_completeness_pct": (">", 99.9),
        "iata_uniqueness_pct": ("=", 100.0),
        "rejection_rate_pct": ("<", 1.0),
        "departure_delay_completeness_pct": (">", 99.0),
    }
    comparison = F.lit(None).cast("string")
    threshold = F.lit(None).cast("double")
    passed = F.lit(False)
    for metric, (op, th) in spec.items():
        is_m = F.col("metric") == F.lit(metric)
        comparison = F.when(is_m, F.lit(op)).otherwise(comparison)
        threshold = F.when(is_m, F.lit(th)).otherwise(threshold)
        passed = F.when(is_m, _passed(F.col("value"), op, th)).otherwise(passed)
    return values.select("metric", F.col("value").cast("double").alias("value"),
                         comparison.alias("comparison"), threshold.alias("threshold"), passed.alias("passed"))


def cancelled_without_delay(raw_flights: DataFrame) -> DataFrame:
    """Raw rows with cancelled exactly '1' and an arrival delay that is NULL or ''."""
    cond = (F.col("cancelled") == F.lit("1")) & F.coalesce(F.col("arrival_delay") == F.lit(""), F.lit(True))
    return raw_flights.agg(F.count_if(cond).alias("count"))


def numeric_origin_codes(raw_flights: DataFrame) -> DataFrame:
    """Raw rows whose untrimmed origin is not 3 characters long or holds a digit."""
    o = F.col("origin_airport")
    cond = o.isNotNull() & ((F.length(o) != 3) | o.rlike("[0-9]"))
    return raw_flights.agg(F.count_if(cond).alias("count"))


def cancellation_reason_counts(raw_flights: DataFrame) -> DataFrame:
    """Frequency of each exact raw reason text; '' and NULL are separate groups."""
    return (raw_flights.groupBy("cancellation_reason").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("cancellation_reason")))


def duplicate_flight_rows(raw_flights: DataFrame) -> DataFrame:
    """Total rows, distinct rows and surplus copies, in one shuffle."""
    groups = clean.deal_rows(raw_flights).groupBy(*raw_flights.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").cast("bigint").alias("total_rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"), "distinct_rows",
        (F.coalesce("total_rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("surplus_copies"))


def unmatched_dimension_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight codes with no exact lookup entry, with the number of flights using each.

    One scan of the flights yields (kind, code) pairs, aggregated with
    map-side combining before the shuffle; the anti-join then runs on the
    small per-code result against the distinct lookup codes.
    """
    pairs = flights.select(F.expr(
        "stack(3, 'airline', airline, 'origin_airport', origin_airport, "
        "'destination_airport', destination_airport) AS (kind, code)"))
    used = pairs.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("flights"))
    known = (airlines.select(F.lit("airline").alias("kind"), F.col("iata_code").alias("code"))
             .unionByName(airports.select(F.lit("origin_airport").alias("kind"), F.col("iata_code").alias("code")))
             .unionByName(airports.select(F.lit("destination_airport").alias("kind"), F.col("iata_code").alias("code")))
             .distinct())
    return used.join(known, ["kind", "code"], "left_anti")


def late_messages_by_partition(log: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    """Out-of-order send times per (topic, partition_no).

    A message is late when a message with a lower offset in its partition
    was sent later; its lag is the latest such send time minus its own.

    A prefix maximum over a whole topic partition would put the partition in
    one task.  Instead offsets are cut into chunks of ``chunk_size``: the
    maximum of earlier chunks comes from a small per-chunk table, and the
    running maximum inside a chunk from a window bounded by the chunk.
    """
    keys = ["topic", "partition_no"]
    m = log.select(*keys, "msg_offset", "sent_at",
                   F.floor(F.col("msg_offset") / F.lit(chunk_size)).alias("chunk"))
    chunk_max = m.groupBy(*keys, "chunk").agg(F.max("sent_at").alias("chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*keys, "chunk", F.max("chunk_max").over(earlier).alias("carry"))
    within = Window.partitionBy(*keys, "chunk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = m.withColumn("prev_max", F.max("sent_at").over(within)).join(carry, [*keys, "chunk"], "left")
    latest_before = F.greatest("prev_max", "carry")
    lag_us = F.unix_micros(latest_before) - F.unix_micros(F.col("sent_at"))
    late = F.coalesce(lag_us > 0, F.lit(False))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_messages"),
        (F.coalesce(F.max(F.when(late, lag_us)), F.lit(0)) / F.lit(1e6)).cast("double").alias("max_lag_seconds"),
    )


def late_flight_rows(deliveries: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    """Rows dated earlier than some row loaded before them, with the latest such date.

    Load numbers are cut into chunks, as in :func:`late_messages_by_partition`, so
    no window holds the whole history.  Rows without a real date play no part.
    """
    parts = [parse_int(c) for c in ("year", "month", "day")]
    rows = deliveries.select(
        "load_no", "delivery_no", date_from_parts(*parts).alias("flight_date"),
        F.floor(F.col("load_no") / F.lit(chunk_size)).alias("chunk")).where("flight_date IS NOT NULL")
    latest = rows.groupBy("chunk").agg(F.max("flight_date").alias("latest"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = latest.select("chunk", F.max("latest").over(earlier).alias("carry"))
    within = Window.partitionBy("chunk").orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("before", F.max("flight_date").over(within)).join(carry, "chunk")
    seen = seen.withColumn("latest_date_before", F.greatest("before", "carry")).where("latest_date_before > flight_date")
    return seen.select("load_no", "delivery_no", "flight_date", "latest_date_before",
                       F.datediff("latest_date_before", "flight_date").alias("days_late"))


LATE_FLIGHT_ROWS_SQL = """
WITH dated AS (
  SELECT load_no, delivery_no,
         TRY_CAST(lpad(CAST(TRY_CAST(trim(year, ' ') AS INTEGER) AS VARCHAR), 4, '0') || '-' || trim(month, ' ') || '-'
                  || trim(day, ' ') AS DATE) AS flight_date
  FROM flight_deliveries),
seen AS (
  SELECT *, max(flight_date) OVER (ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_date_before
  FROM dated WHERE flight_date IS NOT NULL)
SELECT *, date_diff('day', flight_date, latest_date_before) AS days_late FROM seen WHERE latest_date_before > flight_date
"""


# Declared gold layout: column types, key columns, and value rules.  Columns
# ending in _pct or _min are declared NUMERIC(5,2): at most 999.99 in
# magnitude with two decimals; rates lie in 0..100 and counts are >= 0.
GOLD_CONTRACT = {
    "airline_performance": {
        "key": ["iata_code"],
        "columns": {"iata_code": "string", "airline_name": "string", "total_flights": "bigint",
                    "cancelled_flights": "bigint", "cancellation_rate_pct": "double",
                    "operated_flights": "bigint", "avg_arrival_delay_min": "double",
                    "avg_departure_delay_min": "double", "on_time_rate_pct": "double"},
    },
    "airport_delay_summary": {
        "key": ["iata_code"],
        "columns": {"iata_code": "string", "airport_name": "string", "city": "string", "state": "string",
                    "total_departures": "bigint", "avg_departure_delay_min": "double",
                    "avg_arrival_delay_min": "double", "cancelled_flights": "bigint",
                    "cancellation_rate_pct": "double"},
    },
    "delay_by_month_weekday": {
        "key": ["month", "day_of_week"],
        "columns": {"month": "int", "day_of_week": "int", "day_name": "string", "total_flights": "bigint",
                    "avg_arrival_delay_min": "double", "avg_departure_delay_min": "double",
                    "cancellation_rate_pct": "double"},
    },
}


def contract_conformance(gold: dict[str, DataFrame], spec: dict = GOLD_CONTRACT) -> DataFrame:
    """Violations per (table_name, check) of the gold tables against ``spec``.

    Checks: ``columns`` (declared columns missing, extra or of another type;
    read from the schema), ``grain`` (key values repeated or NULL),
    ``precision`` (rows with a _pct/_min value outside NUMERIC(5,2)),
    ``range`` (rows with a rate outside 0..100 or a negative count).
    """
    spark = next(iter(gold.values())).sparkSession
    parts = []
    schema_rows = []
    for name, df in gold.items():
        declared = spec[name]["columns"]
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        bad_cols = sum(1 for c, t in declared.items() if actual.get(c) != t)
        bad_cols += sum(1 for c in actual if c not in declared)
        schema_rows.append((name, "columns", bad_cols))
        keys = spec[name]["key"]
        key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grain = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(key_null.cast("int")).alias("nul"))
                 .agg(F.count_if((F.col("n") > 1) | (F.col("nul") == 1)).alias("violations"))
                 .select(F.lit(name).alias("table_name"), F.lit("grain").alias("check"), "violations"))
        decimals = [c for c in declared if c.endswith("_pct") or c.endswith("_min") if c in actual]
        counts = [c for c, t in declared.items() if t == "bigint" and c in actual]
        rates = [c for c in decimals if c.endswith("_pct")]
        prec_bad = reduce(lambda a, b: a | b, [
            F.coalesce((F.abs(F.col(c)) >= 1000) | (F.round(F.col(c), 2) != F.col(c)), F.lit(False))
            for c in decimals], F.lit(False))
        range_bad = reduce(lambda a, b: a | b, [
            F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False)) for c in rates]
            + [F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts], F.lit(False))
        values = df.agg(F.count_if(prec_bad).alias("precision"), F.count_if(range_bad).alias("range")).select(
            F.lit(name).alias("table_name"),
            F.expr("stack(2, 'precision', precision, 'range', range) AS (check, violations)"))
        parts += [grain, values]
    schema_df = spark.createDataFrame(schema_rows, "table_name string, check string, violations bigint")
    return reduce(DataFrame.unionByName, parts, schema_df)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

def _r(n: str, c: str) -> str:
    return marts._round_sql(n, c)


def _code_bad(c: str) -> str:
    return f"coalesce(NOT regexp_full_match({c}, '[A-Z]{{3}}'), false)"


RAW_ROW_COUNTS_SQL = """
SELECT 'raw.airlines' AS table_name, count(*) AS row_count FROM airlines
UNION ALL SELECT 'raw.airports', count(*) FROM airports
UNION ALL SELECT 'raw.flights', count(*) FROM flights
"""

CLEANED_ROW_COUNTS_SQL = f"""
SELECT 'cleaned.airlines' AS table_name, count(*) AS row_count FROM ({clean.CLEAN_AIRLINES_SQL}) AS a
UNION ALL SELECT 'cleaned.airports', count(*) FROM ({clean.CLEAN_AIRPORTS_SQL}) AS p
UNION ALL SELECT 'cleaned.flights', count(*) FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f
"""

AIRLINE_KEY_VIOLATIONS_SQL = f"""
SELECT iata_code, count(*) AS n FROM ({clean.CLEAN_AIRLINES_SQL}) AS a
GROUP BY iata_code HAVING count(*) > 1 OR iata_code IS NULL
"""

AIRPORT_KEY_VIOLATIONS_SQL = f"""
SELECT iata_code, count(*) AS n FROM ({clean.CLEAN_AIRPORTS_SQL}) AS p
GROUP BY iata_code HAVING count(*) > 1 OR iata_code IS NULL
"""

NULL_FLIGHT_DATE_CHECK_SQL = f"""
SELECT 'flights with NULL flight_date' AS check_name, count(*) FILTER (WHERE flight_date IS NULL) AS count
FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f
"""

NON_IATA_ORIGIN_CHECK_SQL = f"""
SELECT 'flights with non-IATA origin_airport' AS check_name, count(*) FILTER (WHERE length(origin_airport) <> 3) AS count
FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f
"""

ROW_COUNT_METRIC_SQL = f"""
SELECT count(*) AS row_count, count(*) > {DEFAULT_MIN_ROWS} AS passed FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f
"""

FLIGHT_DATE_COMPLETENESS_SQL = f"""
SELECT v AS flight_date_completeness_pct, coalesce(v > 99.9, false) AS passed FROM (
  SELECT {_r('100 * CAST(count(flight_date) AS HUGEINT)', 'count(*)')} AS v FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f) AS m
"""

IATA_UNIQUENESS_SQL = f"""
SELECT v AS iata_uniqueness_pct, coalesce(v = 100, false) AS passed FROM (
  SELECT {_r('100 * CAST(count(DISTINCT iata_code) AS HUGEINT)', 'count(*)')} AS v
  FROM ({marts.AIRLINE_PERFORMANCE_SQL}) AS p) AS m
"""

IATA_REJECTION_RATE_SQL = f"""
SELECT v AS rejection_rate_pct, coalesce(v < 1, false) AS passed FROM (
  SELECT {_r(f"100 * CAST(count(*) FILTER (WHERE {_code_bad('origin_airport')} OR {_code_bad('destination_airport')}) AS HUGEINT)", 'count(*)')} AS v
  FROM flights) AS m
"""

DEPARTURE_DELAY_COMPLETENESS_SQL = f"""
SELECT v AS departure_delay_completeness_pct, coalesce(v > 99, false) AS passed FROM (
  SELECT {_r('100 * CAST(count(departure_delay) AS HUGEINT)', 'count(*)')} AS v
  FROM ({clean.CLEAN_FLIGHTS_SQL}) AS f WHERE cancelled = false) AS m
"""

QUALITY_REPORT_SQL = f"""
SELECT 'row_count' AS metric, CAST(row_count AS DOUBLE) AS value, '>' AS comparison, CAST({float(DEFAULT_MIN_ROWS)} AS DOUBLE) AS threshold,
       coalesce(row_count > {DEFAULT_MIN_ROWS}, false) AS passed FROM ({ROW_COUNT_METRIC_SQL}) AS a
UNION ALL SELECT 'flight_date_completeness_pct', flight_date_completeness_pct, '>', CAST(99.9 AS DOUBLE), passed FROM ({FLIGHT_DATE_COMPLETENESS_SQL}) AS b
UNION ALL SELECT 'iata_uniqueness_pct', iata_uniqueness_pct, '=', CAST(100.0 AS DOUBLE), passed FROM ({IATA_UNIQUENESS_SQL}) AS c
UNION ALL SELECT 'rejection_rate_pct', rejection_rate_pct, '<', CAST(1.0 AS DOUBLE), passed FROM ({IATA_REJECTION_RATE_SQL}) AS d
UNION ALL SELECT 'departure_delay_completeness_pct', departure_delay_completeness_pct, '>', CAST(99.0 AS DOUBLE), passed FROM ({DEPARTURE_DELAY_COMPLETENESS_SQL}) AS e
"""

CANCELLED_WITHOUT_DELAY_SQL = """
SELECT count(*) FILTER (WHERE cancelled = '1' AND (arrival_delay IS NULL OR arrival_delay = '')) AS count FROM flights
"""

NUMERIC_ORIGIN_CODES_SQL = """
SELECT count(*) FILTER (WHERE origin_airport IS NOT NULL
                        AND (length(origin_airport) <> 3 OR regexp_matches(origin_airport, '[0-9]'))) AS count
FROM flights
"""

CANCELLATION_REASON_COUNTS_SQL = """
SELECT cancellation_reason, count(*) AS count FROM flights GROUP BY cancellation_reason
ORDER BY count DESC, cancellation_reason ASC NULLS LAST
"""

DUPLICATE_FLIGHT_ROWS_SQL = """
SELECT (SELECT count(*) FROM flights) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flights) AS d) AS distinct_rows,
       (SELECT count(*) FROM flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights) AS d) AS surplus_copies
"""

UNMATCHED_DIMENSION_CODES_SQL = f"""
WITH f AS ({clean.CLEAN_FLIGHTS_SQL}), a AS ({clean.CLEAN_AIRLINES_SQL}), p AS ({clean.CLEAN_AIRPORTS_SQL})
SELECT 'airline' AS kind, airline AS code, count(*) AS flights FROM f
WHERE airline NOT IN (SELECT iata_code FROM a WHERE iata_code IS NOT NULL) GROUP BY airline
UNION ALL
SELECT 'origin_airport', origin_airport, count(*) FROM f
WHERE origin_airport NOT IN (SELECT iata_code FROM p WHERE iata_code IS NOT NULL) GROUP BY origin_airport
UNION ALL
SELECT 'destination_airport', destination_airport, count(*) FROM f
WHERE destination_airport NOT IN (SELECT iata_code FROM p WHERE iata_code IS NOT NULL) GROUP BY destination_airport
"""

LATE_MESSAGES_BY_PARTITION_SQL = """
WITH w AS (
  SELECT topic, partition_no, sent_at,
         max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM topic_messages)
SELECT topic, partition_no, count(*) AS messages,
       count(*) FILTER (WHERE prev_max > sent_at) AS late_messages,
       CAST(coalesce(max(epoch_us(prev_max) - epoch_us(sent_at)) FILTER (WHERE prev_max > sent_at), 0) AS DOUBLE) / 1e6
         AS max_lag_seconds
FROM w GROUP BY topic, partition_no
"""
