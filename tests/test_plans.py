"""Physical-plan checks: no Python on the data path, no pair-all joins, no global windows,
and filters and projections reach the Parquet scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from busweave.plans import feeds, inference, matching, reports
from busweave.sources.tables import read_table

BATCH_JOBS = {
    **{n: getattr(reports, n) for n in (
        "transfer_times", "transfer_window_share", "extreme_transfers", "describe_durations",
        "duration_histogram", "duration_boxplot_stats", "duration_density", "match_funnel",
        "travel_time_bands", "late_transfers_by_hour", "approx_distinct_riders",
        "approx_transfer_quantiles", "approx_ride_duration_quantiles", "daily_transfer_share",
        "transfer_time_report", "daily_input_audit")},
    **{n: getattr(inference, n) for n in (
        "restrict_to_boardings", "match_departures", "leg_candidates", "nearest_leg_match",
        "pin_first_legs", "choose_feasible_legs", "summarize_itineraries", "validation_metrics",
        "select_inferred_trips", "drop_repeated_itineraries", "match_terminal_boardings",
        "penalty_rank", "within_schedule_tolerance", "realize_itineraries", "infer_rider_trips")},
    **{n: getattr(feeds, n) for n in (
        "normalize_gps_feeds", "build_plan_requests", "ingest_plan_responses", "od_requests",
        "merge_plan_batches", "ellipsoidal_hop_distances", "assign_feed_version")},
    **{n: getattr(matching, n) for n in (
        "terminal_visits", "directional_trips", "choose_directional_shapes", "number_trips",
        "snap_to_shape", "interpolate_passages", "match_gps_to_stops")},
}

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def _physical(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_has_no_python_or_pair_all_joins(spark, sf0001, name):
    plan = _physical(BATCH_JOBS[name](spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plan contains {word}"
    # The only nested-loop join allowed is the feed-version lookup: distinct
    # dates against one city's feed versions (a range with no equality key,
    # bounded by the calendar, not by the data).
    for line in plan.split("\n"):
        if "NestedLoopJoin" in line:
            assert "valid_from" in line and "valid_to" in line, f"{name}: {line.strip()}"
    # A window without partition keys would sort all rows in one task.
    assert not re.search(r"Window \[.*\], \[\], \[", plan), f"{name} has an unpartitioned window"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    b = read_table(spark, sf0001, "boardings").filter(F.col("o_stopPointId") == 490020) \
        .select("o_boarding_id")
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_stopPointId), EqualTo(o_stopPointId,490020)]" in plan
    assert "ReadSchema: struct<o_boarding_id:bigint,o_stopPointId:bigint>" in plan


def test_gps_scan_reads_only_mapped_columns(spark, sf0001):
    plan = feeds.normalize_gps_feeds(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("stopSequence" not in s and "Velocidad" not in s for s in schemas)
