"""Sensor temperature and vibration analytics. Null and 0.00 readings are always excluded."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.functions.clock import (
    HOUR,
    day_of,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from faultmart.functions.records import (
    has_complete_readings,
    has_time,
    is_valid_reading,
)
from faultmart.operators.joins import Lookup
from faultmart.operators.ordered import collapse_runs
from faultmart.operators.ranking import exact_percentiles, build_histogram
from faultmart.schemas import MEASURES
from faultmart.sources.scratch import materialize

_SECONDS_PER_DAY = 86_400
_DRIFT_BINS = 10

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.82


def unpivot_readings(records: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per valid `reading`, with its `measure` and `id_cols`."""
    readings = records.unpivot(list(id_cols), list(MEASURES), "measure", "reading")
    return readings.filter(is_valid_reading("reading"))


def has_variance(col_name: str) -> Column:
    """Return an aggregate that is true if the column has at least two distinct values.

    Compares min and max because a constant column's computed variance may not be exactly 0.
    """
    return F.min(col_name) < F.max(col_name)


def population_stddev(col_name: str) -> Column:
    """Return the population standard deviation aggregate, exactly 0 for a constant column."""
    return F.when(has_variance(col_name), F.stddev_pop(col_name)).otherwise(0.0)


def _correlation() -> Column:
    stddev_product = population_stddev("temperature") * population_stddev("vibration")
    return F.try_divide(F.covar_pop("temperature", "vibration"), stddev_product)


def find_stuck_readings(records: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of consecutive identical readings per sensor, counting duplicate records once."""
    order_cols = ["created_at_dt", *MEASURES]
    valid_records = records.filter(has_complete_readings() & has_time()).select(
        "sensor_id", *order_cols
    )
    # Prefilter by count: it is cheaper than sorting, and few sensors repeat readings often enough.
    repeated_readings = (
        valid_records.groupBy("sensor_id", *MEASURES)
        .count()
        .filter(F.col("count") >= min_length)
    )
    candidate_sensors = Lookup(
        repeated_readings.select("sensor_id").distinct(), "sensor_id"
    )
    candidate_records = candidate_sensors.join_to(valid_records).distinct()

    def has_same_readings(previous: Column, current: Column) -> Column:
        same_temperature = previous["temperature"] == current["temperature"]
        return same_temperature & (previous["vibration"] == current["vibration"])

    hour_bucket = time_bucket("created_at_dt", HOUR)
    return collapse_runs(
        candidate_records,
        ["sensor_id"],
        order_cols,
        has_same_readings,
        hour_bucket,
        min_length,
    ).select(
        "sensor_id",
        F.col("first.created_at_dt").alias("started_at"),
        F.col("last.created_at_dt").alias("ended_at"),
        F.col("length").alias("readings"),
        "first.temperature",
        "first.vibration",
    )


def trends(records: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute each measure's daily slope and the correlation between measures, per sensor.

    Only sensors with at least `min_readings` readings across two or more days are included.
    """
    valid_records = records.filter(has_complete_readings() & has_time()).withColumns(
        {
            "second": seconds_between(
                timestamp_literal("2000-01-01"), F.col("created_at_dt")
            ),
            "day": day_of("created_at_dt"),
        }
    )
    slopes = (
        F.when(
            has_variance(measure), F.regr_slope(measure, "second") * _SECONDS_PER_DAY
        )
        .otherwise(0.0)
        .alias(f"{measure}_per_day")
        for measure in MEASURES
    )
    sensor_trends = valid_records.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        *slopes,
        _correlation().alias("correlation"),
        has_variance("day").alias("several_days"),
    )
    has_enough_data = F.col("several_days") & (F.col("readings") >= min_readings)
    return sensor_trends.filter(has_enough_data).drop("several_days")


def detect_multivariate_anomalies(
    records: DataFrame, min_score: float = ANOMALY_THRESHOLD, min_readings: int = 30
) -> DataFrame:
    """Find records that are outliers for their sensor by squared Mahalanobis distance.

    Sensors with constant or collinear readings are skipped because the distance is undefined.
    """
    valid_records = records.filter(has_complete_readings()).select(
        "sensor_id", "created_at_dt", *MEASURES
    )
    sensor_stats = valid_records.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        *(
            F.avg(F.col(measure).cast("double")).alias(f"mean_{measure}")
            for measure in MEASURES
        ),
        *(population_stddev(measure).alias(f"std_{measure}") for measure in MEASURES),
        _correlation().alias("r"),
    )
    r = F.col("r")
    is_scorable = (F.col("readings") >= min_readings) & (F.abs(r) < 0.999)
    baselines = Lookup(sensor_stats.filter(is_scorable), "sensor_id")
    x, y = (
        (F.col(measure) - F.col(f"mean_{measure}")) / F.col(f"std_{measure}")
        for measure in MEASURES
    )
    score = (x * x - 2 * r * x * y + y * y) / (1 - r * r)
    scored = baselines.join_to(valid_records).select(
        *valid_records.columns, score.alias("score")
    )
    return scored.filter(F.col("score") > min_score)


def delivery_drift(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per `run_date` and measure.

    Readings are binned by the deciles of `history`.
    """
    baseline_histogram = materialize(
        build_histogram(unpivot_readings(history), ["measure"])
    )
    percentiles = {f"edge_{k}": 100 * k // _DRIFT_BINS for k in range(1, _DRIFT_BINS)}
    deciles = exact_percentiles(baseline_histogram, ["measure"], percentiles)
    # Safe to broadcast: one row per measure, like `expected` below.
    bin_edges = F.broadcast(materialize(deciles.drop("readings")))

    def compute_bin_shares(
        readings: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        bin_index = reduce(
            add, ((F.col(edge) < F.col("reading")).cast("int") for edge in percentiles)
        )
        bin_conditions = (F.col("bin") == k for k in range(_DRIFT_BINS))
        total, *counts = (
            F.sum(F.when(condition, F.col("weight")).otherwise(0))
            for condition in (F.isnotnull("reading"), *bin_conditions)
        )
        shares = ((count + 1) / (total + _DRIFT_BINS) for count in counts)
        binned = readings.join(bin_edges, "measure", "left").withColumn(
            "bin", bin_index
        )
        return binned.groupBy(*keys).agg(
            total.alias("readings"), F.array(*shares).alias(output_col)
        )

    # Keep invalid readings as nulls so that a delivery with no valid ones is still in the output.
    delivered_readings = deliveries.unpivot(
        "run_date", list(MEASURES), "measure", "reading"
    ).withColumns(
        {
            "reading": F.when(is_valid_reading("reading"), F.col("reading")),
            "weight": F.lit(1),
        }
    )
    observed = compute_bin_shares(delivered_readings, ["run_date", "measure"], "q")
    expected = compute_bin_shares(baseline_histogram, ["measure"], "p").drop("readings")
    psi_terms = F.zip_with("p", "q", lambda p, q: (q - p) * F.log(q / p))
    psi = F.when(
        F.col("readings") > 0,
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
    )
    return observed.join(F.broadcast(expected), "measure", "left").select(
        "run_date", "measure", "readings", psi.alias("stability_index")
    )
