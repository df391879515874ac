"""Late-arrival risk, judged on days that it was not learned from."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.operators import risk

FLIGHT = ("airline string, origin_airport string, destination_airport string, flight_date date, "
          "scheduled_departure int, arrival_delay int")


def test_error_is_no_larger_than_that_of_carrier_shares(spark, sf001):
    flights = jobs.cleaned_flights(spark, sf001).where("NOT cancelled")
    flights.createOrReplaceTempView("operated_flights")
    late = "CAST(coalesce(arrival_delay > 0, false) AS INT)"
    expected = spark.sql(f"""
        WITH shares AS (SELECT airline, avg({late}) AS share FROM operated_flights WHERE day % 5 != 0 GROUP BY airline)
        SELECT count(*), avg(pow({late} - coalesce(share, (
            SELECT avg({late}) FROM operated_flights WHERE day % 5 != 0)), 2))
        FROM operated_flights LEFT JOIN shares USING (airline)
        WHERE day % 5 = 0""").first()
    scored = jobs.late_arrival_risk(spark, sf001)
    got = scored.selectExpr("count(*)", "avg(pow(CAST(late AS INT) - late_probability, 2))",
                            "min(late_probability)", "max(late_probability)").first()
    assert got[0] == expected[0]
    assert got[1] <= expected[1] + 0.001
    assert 0 <= got[2] <= got[3] <= 1


def test_unseen_groups_fall_back_to_what_is_known(spark):
    known = [("AA", "JFK", "LAX", None, 900, 10)] * 3 + [("BB", "JFK", "LAX", None, None, None)]
    new = [("CC", "SFO", "SEA", None, None, None), ("AA", "SFO", "SEA", None, 2359, 5)]
    rates = risk.late_rates(spark.createDataFrame(known, FLIGHT))
    rows = {row.airline: row for row in risk.late_risk(spark.createDataFrame(new, FLIGHT), rates).collect()}
    assert rows["CC"].late_probability == pytest.approx(3.5 / 5) and not rows["CC"].late
    assert rows["AA"].late_probability == pytest.approx((3 + 200 * 0.7) / 203) and rows["AA"].late


def test_without_training_flights_the_risk_is_one_half(spark):
    none, one = spark.createDataFrame([], FLIGHT), spark.createDataFrame([("AA", "JFK", "LAX", None, 900, 10)], FLIGHT)
    assert risk.late_risk(one, risk.late_rates(none)).first().late_probability == 0.5
