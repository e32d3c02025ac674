"""Shared, lazily built intermediate tables of the inference and transfer jobs.

Each property is a lazy DataFrame built once per context, so a job that
needs, say, feasible legs twice reuses one plan (and Spark reuses its
exchanges).  Tables that several stages reuse are checkpointed when first asked for.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.operators import inference as inf
from busweave.operators import transfers as tr
from busweave.sources import network, passages, planner, ticketing
from busweave.session import checkpoint_root
from busweave.sources.tables import read_table

# The planner and ticketing data belong to this city's network.
PLANNER_CITY = "cg"


class TransitData:
    """Inputs of one data folder and the tables derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, tolerance_minutes: float | None = 90,
                 cut_lineage: bool = True, observed: DataFrame | None = None,
                 tables: dict[str, str] | None = None, days: list[date | None] | None = None):
        """``observed`` replaces the stored passages, e.g. with
        ``operators.matching.stop_events_as_passages(match_gps_to_stops(...))``.
        ``tables`` names other tables to read in place of the usual ones.
        ``days`` restricts planned legs and passages to these days."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.tolerance_minutes = tolerance_minutes
        self.cut_lineage = cut_lineage
        self.observed = observed
        self.tables = tables or {}
        self.days = days

    def cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a table that several later stages reuse.

        The checkpoint goes to the session's shared checkpoint folder: later
        plans start from it (so reuse does not copy the whole upstream plan
        into every consumer) and a lost executor recomputes from it.
        """
        if not self.cut_lineage:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, self.tables.get(name, name))

    def _on_days(self, df: DataFrame, column: str) -> DataFrame:
        if self.days is None:
            return df
        wanted = F.col(column).isin([day for day in self.days if day is not None])
        return df.where(wanted | F.col(column).isNull() if None in self.days else wanted)

    # ------------------------------------------------------------ inputs
    @cached_property
    def responses(self) -> DataFrame:
        return self.table("plan_responses")

    @cached_property
    def raw_legs(self) -> DataFrame:
        return planner.ingest_responses(self.responses)

    @cached_property
    def planned(self) -> DataFrame:
        return self.cut(self._on_days(planner.localize_legs(self.raw_legs), "otp_date"))

    @cached_property
    def passages(self) -> DataFrame:
        if self.observed is not None:
            return self.cut(self.observed)
        return self.cut(self._on_days(passages.clean_passages(self.table("passages")), "service_date"))

    @cached_property
    def boardings(self) -> DataFrame:
        return self.table("boardings")

    @cached_property
    def taps(self) -> DataFrame:
        """One row per tap id."""
        return ticketing.one_row_per_tap(self.boardings)

    @cached_property
    def vehicle_taps(self) -> DataFrame:
        return ticketing.vehicle_boardings(self.boardings)

    @cached_property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @cached_property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    # ------------------------------------------------------------ legs
    @cached_property
    def bus_legs(self) -> DataFrame:
        return planner.split_by_mode(self.planned)[0]

    @cached_property
    def walk_legs(self) -> DataFrame:
        return planner.split_by_mode(self.planned)[1]

    @cached_property
    def departures(self) -> DataFrame:
        return inf.departures(self.bus_legs, self.passages, self.tolerance_minutes)

    @cached_property
    def arrivals(self) -> DataFrame:
        return inf.arrivals(self.departures, self.passages)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.cut(inf.leg_candidates(self.arrivals, self.walk_legs))

    @cached_property
    def chosen(self) -> DataFrame:
        return inf.choose_feasible_legs(self.candidates)

    @cached_property
    def complete(self) -> DataFrame:
        return inf.complete_itineraries(self.chosen, self.planned)

    @cached_property
    def feasible(self) -> DataFrame:
        return self.cut(inf.feasible_legs(self.chosen, self.planned))

    def with_stop_locations(self, legs: DataFrame) -> DataFrame:
        return network.attach_stop_columns(
            legs, self.stops, self.feeds, PLANNER_CITY, "otp_date",
            {"from": "otp_from_stop_id", "to": "otp_to_stop_id"},
            {"stop_lat": "stop_lat", "stop_lon": "stop_lon"})

    def with_riders(self, legs: DataFrame) -> DataFrame:
        t = self.taps.select(F.col("o_boarding_id").alias("otp_user_trip_id"),
                             F.col("cardNum").alias("card_num"),
                             F.to_date("o_boarding_datetime").alias("date"))
        return legs.join(t, "otp_user_trip_id", "left")

    @cached_property
    def located(self) -> DataFrame:
        return self.with_stop_locations(self.feasible)

    @cached_property
    def rider_legs(self) -> DataFrame:
        """Feasible legs with stop coordinates, card number and date."""
        return self.cut(self.with_riders(self.located))

    @cached_property
    def summary(self) -> DataFrame:
        return inf.summarize_itineraries(self.rider_legs)

    @cached_property
    def metrics(self) -> DataFrame:
        return self.cut(inf.validation_metrics(self.summary, self.taps))

    @cached_property
    def valid(self) -> DataFrame:
        return inf.valid_itineraries(self.metrics)

    @cached_property
    def inferred(self) -> DataFrame:
        return inf.select_inferred_trips(self.valid)

    # ------------------------------------------------------------ transfers
    @cached_property
    def transfers(self) -> DataFrame:
        return tr.transfer_times(self.feasible)

    @cached_property
    def plausible(self) -> DataFrame:
        return tr.plausible_transfers(self.transfers)

    # ------------------------------------------------------------ metric values
    def ride_values(self) -> DataFrame:
        from busweave.functions.times import minutes_between
        return (self.feasible.filter(F.col("otp_mode") == "BUS")
                .select(F.lit("ride_mins").alias("metric"),
                        minutes_between("bt_start_time", "bt_end_time").alias("v")))

    def transfer_values(self, whole_minutes: bool = False) -> DataFrame:
        v = F.col("gap_seconds") / F.lit(60.0)
        if whole_minutes:
            v = F.floor(F.col("gap_seconds") / F.lit(60)).cast("double")
        return self.plausible.select(F.lit("transfer_mins").alias("metric"), v.alias("v"))

    def validation_values(self) -> DataFrame:
        m = self.metrics
        cols = ["start_diff", "origin_dist", "obs_duration_mins"]
        stacked = m.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in cols
        ])).alias("r"))
        return stacked.select("r.metric", "r.v")
