"""Jobs that analyze the stored temperature and vibration readings."""

from pyspark.sql import DataFrame, SparkSession

from faultmart.analytics import limits, readings
from faultmart.sources.inputs import Inputs


def equipment_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each equipment's readings at failure, to set alarm thresholds.

    Returns one row per equipment and measure, with the 5th, 50th, 95th and 99th percentiles.
    """
    inputs = Inputs(spark, data_dir)
    return limits.equipment_percentiles(inputs.history, inputs.pairs)


def sensor_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier readings using the median absolute deviation (MAD), which is robust to spikes.

    A reading is an outlier if it is more than six MADs from its sensor's median. A sensor needs at
    least 20 readings and a nonzero MAD.
    """
    return limits.detect_outliers(Inputs(spark, data_dir).history)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported identical readings.

    Real readings vary, so five or more consecutive identical ones indicate a stuck sensor.
    Duplicate records are counted once.
    """
    return readings.find_stuck_readings(Inputs(spark, data_dir).history)


def sensor_reading_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's drift rates and the correlation between vibration and temperature.

    A nonzero slope suggests wear or loss of calibration. A sensor needs at least ten records across
    two or more days.
    """
    return readings.trends(Inputs(spark, data_dir).history)


def joint_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate anomalies, including records whose readings look normal individually.

    Vibration normally correlates with temperature. A record is anomalous if the probability of such
    an extreme pair of readings is below 0.001 for its sensor.
    """
    return readings.detect_multivariate_anomalies(Inputs(spark, data_dir).history)
