"""Fare-card taps paired with the same card's next tap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busweave.functions.codes import is_terminal_code

TAP_COLUMNS = ["o_boarding_id", "o_route", "o_busCode", "o_tripNum", "o_stopPointId",
               "o_stop_lat", "o_stop_lon", "o_boarding_datetime", "o_gps_datetime"]


def distinct_taps(boardings: DataFrame) -> DataFrame:
    """Boarding rows with exact repeats removed."""
    return boardings.distinct()


def vehicle_boardings(boardings: DataFrame) -> DataFrame:
    """Taps made on board a bus (not at a terminal turnstile), ``o_`` columns only."""
    return (boardings.filter(~is_terminal_code(F.col("o_busCode")))
            .select(*TAP_COLUMNS).distinct())


def terminal_boardings(boardings: DataFrame) -> DataFrame:
    """Distinct taps made at terminal turnstiles (all-digit vehicle codes)."""
    return boardings.filter(is_terminal_code(F.col("o_busCode"))).distinct()


def one_row_per_tap(boardings: DataFrame) -> DataFrame:
    """One row per tap id; rows sharing an id are copies, so any one stands for all."""
    cols = [c for c in boardings.columns if c != "o_boarding_id"]
    first = F.min(F.struct(*cols)).alias("t")
    return boardings.groupBy("o_boarding_id").agg(first).select("o_boarding_id", "t.*")
