"""Delay chains, aircraft on the ground, connections, dated names, rank ranges, fleet sizes and drift."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import jobs, workspace
from tarmac.operators import certainty, connections, drift, effects, names, rotations
from tarmac.plans import fleet
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (jobs.delay_chain_sources, rotations.DELAY_CHAIN_SOURCES_SQL),
    (jobs.aircraft_on_ground_peaks, rotations.AIRCRAFT_ON_GROUND_PEAKS_SQL),
    (jobs.broken_connections, connections.BROKEN_CONNECTIONS_SQL),
    (jobs.airline_performance_as_named, names.AIRLINE_PERFORMANCE_AS_NAMED_SQL),
    (jobs.delivery_drift_report, drift.DELIVERY_DRIFT_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001).collect(), duckdb_rows(sf0001, sql))


COLUMNS = ("airline string, tail_number string, day int, origin_airport string, destination_airport string, "
           "scheduled_departure int, departure_delay int, scheduled_arrival int, arrival_delay int, cancelled boolean")


def _flights(spark, rows):
    """Made-up flights of January 2015."""
    return spark.createDataFrame(rows, COLUMNS).withColumn("flight_date", F.make_date(F.lit(2015), F.lit(1), "day"))


def test_minutes_are_traced_to_the_first_late_flight(spark):
    flights = _flights(spark, [
        ("AA", "N1", 1, "AAA", "BBB", 600, 20, 700, 20, False),
        ("AA", "N1", 1, "AAA", "BBB", 600, 20, 700, 20, False),  # repeated row
        ("AA", "N1", 1, "BBB", "CCC", 800, 15, 900, 15, False),
        ("AA", "N1", 1, "CCC", "AAA", 1000, 0, 1100, 0, False),  # punctual: the chain ends
        ("AA", "N1", 1, "AAA", "DDD", 1200, 5, 1300, 7, False),
        ("AA", "N1", 1, "DDD", "AAA", 1400, None, 1500, None, True),  # cancelled: left out
        ("AA", "N1", 1, "DDD", "AAA", 1600, 3, 1700, 2, False),
        ("AA", "N1", 2, "AAA", "BBB", 600, 9, 700, 9, False),  # a new day starts a new chain
    ])
    assert [tuple(row) for row in rotations.delay_chain_sources(flights).collect()] == [("AAA", 3, 5, 36, 17, 2)]


def test_aircraft_on_the_ground(spark):
    flights = _flights(spark, [
        ("AA", "N1", 1, "AAA", "BBB", 2200, 0, 2300, 30, False),  # stays from 23:30 until 06:00
        ("AA", "N1", 2, "BBB", "AAA", 600, 0, 700, 0, False),
        ("AA", "N2", 2, "CCC", "BBB", 100, 0, 200, 0, False),  # joins it at 02:00, leaves at midnight
        ("AA", "N2", 2, "BBB", "CCC", 2400, 0, 100, 0, False),
        ("AA", "N3", 2, "CCC", "BBB", 100, 0, 260, 0, False),  # 02:60 is no time
    ])
    found = rotations.ground_peaks(rotations.ground_stays(flights)).orderBy("ground_date").collect()
    assert [(row.iata_code, row.ground_date.day, row.peak_aircraft, row.peak_time) for row in found] == [
        ("BBB", 1, 1, 2330), ("BBB", 2, 2, 200)]


def test_connections_hold_or_break(spark):
    flights = _flights(spark, [
        ("AA", "N1", 1, "AAA", "HUB", 800, 0, 900, 10, False),
        ("AA", "N2", 1, "HUB", "BBB", 930, 10, 1100, 0, False),  # 30 minutes left: holds
        ("AA", "N3", 1, "HUB", "CCC", 930, 9, 1100, 0, False),  # 29 minutes: broken
        ("AA", "N4", 1, "HUB", "DDD", 1300, None, 1400, None, True),  # cancelled after 240 minutes: broken
        ("AA", "N5", 1, "HUB", "DDD", 1301, 0, 1400, 0, False),  # too late
        ("AA", "N6", 1, "HUB", "AAA", 1000, 0, 1100, 0, False),  # back to where it came from
        ("BB", "N7", 1, "HUB", "DDD", 1000, 0, 1100, 0, False),  # another carrier
    ])
    found = connections.broken_connections(flights)
    assert [tuple(row) for row in found.collect()] == [("HUB", 3, 2, 66.67)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rank_ranges_agree_with_redrawing_every_flight(spark, sf0001):
    found = {(row.kind, row.iata_code): row for row in jobs.delay_rank_ranges(spark, sf0001).collect()}
    ranks = duckdb_rows(sf0001, certainty.DELAY_RANKS_SQL)
    assert {(kind, code): (flights, rank) for kind, code, flights, rank in ranks} == {
        key: (row.flights, row.delay_rank) for key, row in found.items()}
    flown = jobs.cleaned_flights(spark, sf0001).where("NOT cancelled AND arrival_delay IS NOT NULL")
    codes, delays = zip(*flown.select("airline", "arrival_delay").collect(), strict=True)
    carriers, place = np.unique(codes, return_inverse=True)
    random, redraws = np.random.default_rng(1), 3000
    means = np.full((redraws, len(carriers)), np.nan)
    for redraw in range(redraws):
        times = random.poisson(1, len(delays))
        weight = np.bincount(place, times)
        means[redraw] = np.divide(np.bincount(place, times * delays), weight, where=weight > 0, out=means[redraw])
    better = (means[:, None, :] > means[:, :, None]).sum(axis=2) + 1
    for i, carrier in enumerate(carriers):
        row, rank = found["airline", carrier], better[~np.isnan(means[:, i]), i]
        assert (rank < row.rank_low).mean() <= 0.1 and (rank <= row.rank_low).mean() >= 0.01
        assert (rank > row.rank_high).mean() <= 0.1 and (rank >= row.rank_high).mean() >= 0.01


def test_effects_are_the_least_squares_solution(spark, sf0001):
    found = {(row.factor, row.factor_value): row for row in jobs.adjusted_delay_effects(spark, sf0001).collect()}
    flown = jobs.cleaned_flights(spark, sf0001).where("NOT cancelled AND arrival_delay IS NOT NULL")
    rows = flown.select(*effects.FACTORS, "arrival_delay").collect()
    keys = [[(name, str(row[name])) for name in effects.FACTORS] for row in rows]
    place = {key: i for i, key in enumerate(sorted(set().union(*keys)))}
    assert found.keys() == place.keys()
    design, delay = np.zeros((len(rows), len(place))), np.array([row.arrival_delay for row in rows], float)
    for flight, values in enumerate(keys):
        design[flight, [place[key] for key in values]] = 1
    want = np.linalg.solve(design.T @ design + 10 * np.eye(len(place)), design.T @ (delay - delay.mean()))
    for key, i in place.items():
        own = delay[design[:, i] == 1]
        assert found[key].flights == len(own) and abs(found[key].avg_arrival_delay_min - own.mean()) <= 0.005 + 1e-9
        assert abs(found[key].effect_min - want[i]) <= 2 * effects.TOLERANCE


def test_effects_of_no_flights(spark):
    none = spark.createDataFrame([("AA", "AAA", "BBB", 1, None, False), ("AA", "AAA", "BBB", 1, 5, True)],
                                 "airline string, origin_airport string, destination_airport string, month int, "
                                 "arrival_delay int, cancelled boolean")
    assert effects.adjusted_delay_effects(effects.shared_flights(none)).count() == 0


def test_fleet_sizes_come_from_summaries(spark, sf0001):
    exact = {tuple(row[:3]): row[3] for row in duckdb_rows(sf0001, fleet.EXACT_FLEET_SIZE_SQL)}
    store = workspace.new_run_dir(spark, "fleet")
    flights = jobs.clean.clean_flights(jobs.tables.read_table(spark, sf0001, "flight_deliveries"), carried=["delivery_no"])
    for part in ("delivery_no > 6", "delivery_no <= 7"):  # in any order, one delivery twice
        fleet.add_flights(spark, store, flights.where(part))
    found = {tuple(row[:3]): row[3] for row in fleet.fleet_size_by_period(spark, store).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - exact[key]) <= 0.05 * exact[key] for key in exact)


def test_a_planted_shift_is_reported_and_an_unchanged_delivery_is_not(spark):
    values = spark.range(2000).select((F.col("id") % 100).cast("int").alias("value"), F.lit(False).alias("cancelled"))
    parts = [values.select("cancelled", F.lit(number).cast("long").alias("delivery_no"), *(
        (F.col("value") + (15 if number == 3 and name == "taxi_out" else 0)).alias(name) for name in drift.MEASURES)) for number in (1, 2, 3)]
    found = drift.delivery_drift(drift.value_counts(parts[0].union(parts[1]).union(parts[2]))).collect()
    assert {(row.delivery_no, row.measure) for row in found if row.shifted} == {(3, "taxi_out")}
    assert {round(row.shift, 6) for row in found} == {0.0, 0.15}
