"""Helpers for tables containing multiple deliveries, each identified by `run_date`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_run_dates(df: DataFrame) -> list[str]:
    """Return the distinct run dates as yyyy-MM-dd strings in ascending order.

    There is at most one value per calendar day, so the result is safe to collect.
    """
    return sorted(
        run_date.isoformat()
        for (run_date,) in df.select("run_date").distinct().collect()
    )


def filter_by_run_date(df: DataFrame, run_date: str) -> DataFrame:
    """Return the rows for the given `run_date`."""
    return df.filter(F.col("run_date") == F.lit(run_date).cast("date"))


def get_latest_delivery(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `run_date`."""
    return df.filter(F.col("run_date") == df.select(F.max("run_date")).scalar())


def build_delivery_calendar(df: DataFrame) -> DataFrame:
    """Return each `run_date` with its zero-based `delivery_no` and `next_run_date`.

    There is at most one row per calendar day, so the result is marked for broadcast.
    """
    dates_df = df.select(F.sort_array(F.collect_set("run_date")).alias("dates"))
    entries = F.transform(
        "dates",
        lambda run_date, index: F.struct(
            run_date.alias("run_date"),
            index.alias("delivery_no"),
            F.get("dates", index + 1).alias("next_run_date"),
        ),
    )
    return F.broadcast(dates_df.select(F.inline(entries)))
