"""Keyed upsert in a single shuffle. As in SQL's MERGE, a key containing a null never matches."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apply_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` with matched rows replaced from `source` and unmatched source rows inserted.

    A duplicate non-null key in the source is ambiguous, so evaluating the result raises an error
    that names the key. The duplicate check reuses the shuffle that matches the rows, so the source
    is computed only once.
    """
    has_null_key = reduce(or_, map(F.isnull, keys))
    # Null keys never match, so salt those rows, including exact duplicates, to avoid skew.
    salt = F.when(has_null_key, F.hash(F.spark_partition_id(), *target.columns))
    key_window = Window.partitionBy(*keys, "_spread")
    error_message = F.concat(
        F.lit("the source repeats the key "), F.to_json(F.struct(*keys))
    )
    should_keep = (
        F.when(has_null_key, True)
        .when(F.col("_source_rows") > 1, F.raise_error(error_message))
        .otherwise(F.col("_from_source") | (F.col("_source_rows") == 0))
    )
    return (
        target.withColumn("_from_source", F.lit(False))
        .unionByName(source.select(*target.columns, F.lit(True).alias("_from_source")))
        .withColumn("_spread", salt)
        .withColumn("_source_rows", F.count_if("_from_source").over(key_window))
        .filter(should_keep)
        .select(target.columns)
    )
