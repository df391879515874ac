"""Hand-built rows with known answers, including the odd ones cleaning must handle."""

from __future__ import annotations

import pytest

from tarmac.operators import clean, marts, quality, reports
from tarmac.schemas import RAW_AIRLINE_COLUMNS, RAW_AIRPORT_COLUMNS, RAW_FLIGHT_COLUMNS

# Made-up flights for the test: (airline, origin, dest, month, day, weekday, dep, arr, cancelled), year 2015.
ROWS = [
    ("AA", "ATL", "JFK", "1", "1", "4", "10", "20", "0"),       # late flight
    ("AA", " atl ", "JFK", "1", "1", "4", "-5", "0", "0"),      # normalised code; 0 is on time
    ("AA", "ATL", "JFK", "1", "2", "5", "3", None, "0"),        # NULL arrival: on time, not in the mean
    ("AA", "ATL", "JFK", "1", "2", "5", None, None, "1"),       # cancelled
    ("AA", "ATL", "JFK", "1", "2", "5", "99", "99", None),      # NULL status counts in the total only
    ("AA", "ATL", "JFK", "1", "1", "4", "10", "20", "0"),       # exact copy of the first row
    ("aa", "JFK", "ATL", "1", "1", "4", "1", "1", "0"),         # lower-case carrier is its own group
    ("DL", "JFK", "ATL", "2", "1", "7", None, None, "1"),       # no operated flight
    ("AA", "10397", "JFK", "1", "1", "4", "0", "0", "0"),       # numeric airport id: dropped
    (" ", "ATL", "JFK", "1", "1", "4", "0", "0", "0"),          # blank carrier: dropped
    ("AA", "ATL", None, "1", "1", "4", "0", "0", "0"),          # NULL destination: dropped
]


def _flights(spark, rows=ROWS, **overrides):
    out = []
    for a, o, d, m, day, wd, dep, arr, canc in rows:
        r = {c: "" for c in RAW_FLIGHT_COLUMNS}
        r.update(year="2015", month=m, day=day, day_of_week=wd, airline=a, origin_airport=o,
                 destination_airport=d, departure_delay=dep, arrival_delay=arr, cancelled=canc, diverted="0")
        r.update(overrides)
        out.append(tuple(r[c] for c in RAW_FLIGHT_COLUMNS))
    return spark.createDataFrame(out, ", ".join(f"{c} string" for c in RAW_FLIGHT_COLUMNS))


def _airlines(spark, rows=(("AA", "American"), ("DL", "Delta"))):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in RAW_AIRLINE_COLUMNS))


def _airports(spark):
    rows = [("ATL", "Atlanta Intl", "Atlanta", "GA", "USA", "33.6", "-84.4"),
            ("JFK", "Kennedy", "New York", "NY", "USA", "", "-73.8")]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_AIRPORT_COLUMNS))


def test_cleaning_keeps_eight_rows(spark):
    assert clean.clean_flights(_flights(spark)).count() == 8


def test_airline_performance(spark):
    f = clean.clean_flights(_flights(spark))
    got = {r.iata_code: tuple(r)[1:] for r in marts.airline_performance(f, clean.clean_airlines(_airlines(spark))).collect()}
    assert got == {
        "AA": ("American", 6, 1, 16.67, 4, 13.33, 4.5, 50.0),
        "aa": (None, 1, 0, 0.0, 1, 1.0, 1.0, 0.0),
        "DL": ("Delta", 1, 1, 100.0, 0, None, None, None),
    }
    perf = marts.airline_performance(f, clean.clean_airlines(_airlines(spark)))
    assert [r.iata_code for r in reports.top_airlines_by_delay(perf).collect()] == ["AA", "aa", "DL"]
    assert [r.airline_name for r in reports.contract_top_airlines(perf).collect()] == ["Delta", "American", None]


def test_airport_and_calendar_groups(spark):
    f = clean.clean_flights(_flights(spark))
    airports = {r.iata_code: (r.total_departures, r.cancellation_rate_pct, r.avg_arrival_delay_min)
                for r in marts.airport_delay_summary(f, clean.clean_airports(_airports(spark))).collect()}
    assert airports == {"ATL": (6, 16.67, 13.33), "JFK": (2, 50.0, 1.0)}
    cells = {(r.month, r.day_of_week): (r.day_name, r.total_flights, r.avg_arrival_delay_min, r.cancellation_rate_pct)
             for r in marts.delay_by_month_weekday(f).collect()}
    assert cells == {(1, 4): ("Thursday", 4, 10.25, 0.0), (1, 5): ("Friday", 3, None, 33.33),
                     (2, 7): ("Sunday", 1, None, 100.0)}


def test_rejection_rate_counts_untrimmed_codes(spark):
    (r,) = quality.iata_rejection_rate(_flights(spark)).collect()
    assert (r.rejection_rate_pct, r.passed) == (18.18, False)


def test_rounding_is_half_away_from_zero(spark):
    rows = [("AA", "ATL", "JFK", "1", "1", "4", "0", "1", "0")] * 199 + [("AA", "ATL", "JFK", "1", "1", "4", "0", "2", "0")]
    f = clean.clean_flights(_flights(spark, rows))
    (r,) = marts.airline_performance(f, clean.clean_airlines(_airlines(spark))).collect()
    assert r.avg_arrival_delay_min == 1.01  # 201 / 200 = 1.005 exactly
    neg = [(a, o, d, m, day, wd, dep, "-" + arr, c) for a, o, d, m, day, wd, dep, arr, c in rows]
    (r,) = marts.airline_performance(clean.clean_flights(_flights(spark, neg)),
                                     clean.clean_airlines(_airlines(spark))).collect()
    assert r.avg_arrival_delay_min == -1.01


def test_weekday_outside_one_to_seven_has_no_name(spark):
    f = clean.clean_flights(_flights(spark, [("AA", "ATL", "JFK", "1", "1", "8", "0", "0", "0")]))
    assert marts.delay_by_month_weekday(f).first().day_name is None


@pytest.mark.parametrize("override", [{"departure_delay": "abc"}, {"departure_delay": "1.0"},
                                      {"month": "2", "day": "30"}, {"day_of_week": " "}, {"taxi_in": "\t3"}])
def test_strict_cleaning_fails_and_lenient_gives_null(spark, override):
    raw = _flights(spark, ROWS[:1], **override)
    with pytest.raises(Exception, match="malformed value in a kept flight row"):
        clean.clean_flights(raw).collect()
    with pytest.raises(Exception, match="malformed value in a kept flight row"):  # even when the bad column is not read downstream
        clean.clean_flights(raw).select("airline").collect()
    (row,) = clean.clean_flights(raw, strict=False).collect()
    col = {"month": "flight_date", "day_of_week": "day_of_week"}.get(next(iter(override)), next(iter(override)))
    assert row[col] is None


def test_bad_values_in_dropped_rows_never_fail(spark):
    raw = _flights(spark, [ROWS[9]], departure_delay="abc")  # blank carrier: the row is dropped
    assert clean.clean_flights(raw).count() == 0


def test_airport_coordinates_must_be_numbers(spark):
    bad = spark.createDataFrame([("ATL", "A", "B", "GA", "USA", "N/A", "1")],
                                ", ".join(f"{c} string" for c in RAW_AIRPORT_COLUMNS))
    with pytest.raises(Exception, match="malformed number in latitude: 'N/A'"):
        clean.clean_airports(bad).collect()


def test_duplicate_carrier_code_fails_the_kpis(spark):
    from tarmac.operators.lookups import KeyViolation

    airlines = clean.clean_airlines(_airlines(spark, [("AA", "American"), ("aa ", "American Two")]))
    with pytest.raises(KeyViolation):
        marts.airline_performance(clean.clean_flights(_flights(spark)), airlines)
    assert [tuple(r) for r in quality.key_violations(airlines).collect()] == [("AA", 2)]


def test_routes_and_months(spark):
    f = clean.clean_flights(_flights(spark))
    routes = {(r.origin_airport, r.destination_airport): tuple(r)[2:] for r in marts.route_delay_summary(f).collect()}
    assert routes == {("ATL", "JFK"): (6, 1, 16.67, 4, 13.33, 4.5, 50.0), ("JFK", "ATL"): (2, 1, 50.0, 1, 1.0, 1.0, 0.0)}
    months = {(r.iata_code, r.month): tuple(r)[2:] for r in marts.monthly_airline_trend(f).collect()}
    assert months == {("AA", 1): (6, 16.67, 13.33, 50.0), ("aa", 1): (1, 0.0, 1.0, 0.0), ("DL", 2): (1, 100.0, None, None)}


def test_delay_causes(spark):
    raw = _flights(spark, ROWS[:2], weather_delay="7", airline_delay="0").unionByName(_flights(spark, ROWS[7:8]))
    got = {r.iata_code: r for r in marts.delay_cause_breakdown(clean.clean_flights(raw)).collect()}
    assert (got["AA"].delayed_flights, got["AA"].weather_delay_min, got["AA"].airline_delay_min) == (2, 14, 0)
    assert (got["DL"].delayed_flights, got["DL"].weather_delay_min) == (0, 0)


def test_unmatched_codes(spark):
    f, airports = clean.clean_flights(_flights(spark)), clean.clean_airports(_airports(spark))
    got = quality.unmatched_dimension_codes(f, clean.clean_airlines(_airlines(spark)), airports)
    # Kennedy has no latitude, so the cleaned lookup lacks it.
    assert {tuple(r) for r in got.collect()} == {("airline", "aa", 1), ("origin_airport", "JFK", 2),
                                                  ("destination_airport", "JFK", 6)}


def test_silver_kpis(spark):
    # Made-up silver flights: late by 2.5 minutes, no arrival delay, cancelled, and of unknown status.
    rows = [("AA", "American", 2.5, 1.0, 0), ("AA", "American", None, 2.0, 0), ("AA", "American", 9.0, 9.0, 1),
            ("AA", "American", 9.0, 9.0, None)]
    silver = spark.createDataFrame(rows, "AIRLINE string, AIRLINE_NAME string, ARRIVAL_DELAY double, "
                                         "DEPARTURE_DELAY double, CANCELLED int")
    assert [tuple(r) for r in marts.silver_airline_performance(silver).collect()] == [
        ("AA", "American", 4, 1, 25.0, 2, 2.5, 1.5, 50.0)]


def test_late_messages(spark):
    # Made-up send times, in seconds: the third and fourth message are older than the second.
    sent = [(0, 10), (1, 50), (2, 20), (3, 45), (4, 50)]
    log = spark.createDataFrame([("flights", 0, o, s) for o, s in sent],
                                "topic string, partition_no int, msg_offset long, s long")
    log = log.selectExpr("topic", "partition_no", "msg_offset", "timestamp_seconds(s) AS sent_at")
    assert [tuple(r) for r in quality.late_messages_by_partition(log).collect()] == [("flights", 0, 5, 2, 30.0)]


def test_gold_contract_names_each_violation(spark):
    perf = marts.airline_performance(clean.clean_flights(_flights(spark)), clean.clean_airlines(_airlines(spark)))

    def violated(**changes):
        report = quality.contract_conformance({"airline_performance": perf.selectExpr(
            *(f"{changes.get(c, c)} AS {c}" for c in perf.columns))}).collect()
        return {r.check: r.violations for r in report if r.violations}

    assert violated() == {}
    assert violated(cancellation_rate_pct="cancellation_rate_pct + 0.001D") == {"precision": 3, "range": 1}
    assert violated(on_time_rate_pct="-1.0D") == {"range": 3}
    assert violated(iata_code="nullif(iata_code, 'DL')") == {"grain": 1}
