"""Physical plans: broadcast lookups, pruned scans, no Python per row, one JSON parse."""

from __future__ import annotations

from tarmac import jobs
from tarmac.operators import clean, rotations
from tarmac.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_evaluation_anywhere(spark, sf0001):
    for job in (jobs.airline_performance, jobs.cleaned_flights, jobs.decode_flight_messages, jobs.silver,
                jobs.quality_report, jobs.late_messages_by_partition, jobs.flow_reconciliation):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_lookup_joins_are_broadcast(spark, sf0001):
    for job in (jobs.flights_with_airline, jobs.flights_with_origin_airport, jobs.silver):
        plan = _plan(job(spark, sf0001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__


def test_kpis_aggregate_before_the_name_join(spark, sf0001):
    plan = _optimized(jobs.airline_performance(spark, sf0001))
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate" in plan[join_at:], "flights must be aggregated below the join"


def test_probe_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.cancelled_without_delay(spark, sf0001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "arrival_delay" in read and "cancelled" in read and "origin_airport" not in read


def test_topic_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.decode_flight_messages(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,flights)]" in plan


def test_message_fields_are_parsed_once(spark, sf0001):
    """One parser for every message, and two more only for texts with a bracket; silver reads the log once."""
    fields, bracket = "from_json(ArrayType(StructType(StructField(YEAR", "THEN Contains("
    plan = _optimized(jobs.decode_flight_messages(spark, sf0001))
    assert (plan.count(fields), plan.count("from_json("), plan.count(bracket)) == (1, 3, 1)
    plan = _optimized(jobs.drop_incomplete_rows(spark, sf0001))
    assert (plan.count(fields), plan.count("from_json("), plan.count("msg_value#") > 0) == (1, 3, True)
    assert plan.count("Relation [msg_key") == 1


def test_gold_tables_share_one_aggregation(spark, sf0001):
    from tarmac.operators import clean
    from tarmac.plans.batch_elt import gold_tables
    from tarmac.sources import tables

    state, _ = gold_tables(clean.clean_flights(tables.raw_flights(spark, sf0001)),
                           jobs.cleaned_airlines(spark, sf0001), jobs.cleaned_airports(spark, sf0001))
    assert "Expand" in _plan(state)


def test_large_lookups_are_not_forced_into_a_broadcast(spark, sf0001):
    from tests.oracle import assert_same_rows
    from tarmac.operators import enrich

    flights, airlines = jobs.cleaned_flights(spark, sf0001), jobs.cleaned_airlines(spark, sf0001)
    hinted = enrich.join_airline(flights, airlines)
    unhinted = enrich.join_airline(flights, airlines, max_broadcast_rows=0)
    assert "strategy=broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in unhinted._jdf.queryExecution().analyzed().toString()
    assert_same_rows(hinted.collect(), unhinted.collect())


def _shuffles_below_grouping(df) -> tuple[int, bool]:
    """How often rows are shuffled by their first column, and whether no grouping comes before that."""
    plan = _plan(df)
    at = plan.rindex("Exchange hashpartitioning(year#")
    return plan.count("Exchange hashpartitioning(year#"), "HashAggregate" not in plan[at:]


def test_repeated_rows_are_counted_after_they_were_dealt(spark, sf0001):
    assert _shuffles_below_grouping(jobs.duplicate_flight_rows(spark, sf0001)) == (1, True)


def test_repeated_rows_are_dropped_after_they_were_dealt(spark, sf0001):
    assert _shuffles_below_grouping(jobs.distinct_raw_flights(spark, sf0001)) == (1, True)


def test_ground_stays_keep_their_partitions_small(spark, sf0001):
    """Aircraft stay dealt over a given number of partitions, which are not joined again by their compressed size."""
    plan = _plan(rotations.ground_stays(jobs.fleet_flights(spark, sf0001)))
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning(tail_number#" in line]
    assert dealt and all("REPARTITION_BY_NUM" in line for line in dealt)


def test_flights_are_shuffled_once_for_their_inbound_flights(spark, sf0001):
    assert _plan(jobs.inbound_delay_effect(spark, sf0001)).count("Exchange hashpartitioning(tail_number#") == 1


def test_values_of_rejected_rows_are_parsed_in_a_loop(spark, sf0001):
    """One loop instead of an expression for each value keeps the generated code short."""
    flags = clean._flagged(tables.raw_flights(spark, sf0001)).select("malformed_value")
    assert _optimized(flags).count("try_cast(") <= 4


def test_accepted_rows_are_not_checked_again(spark, sf0001):
    assert "raise_error" not in _optimized(clean.clean_accepted_flights(tables.raw_flights(spark, sf0001)))
