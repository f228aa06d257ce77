"""Join strategies for skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from faultmart.sources.scratch import materialize, materialize_with_size

# A key is hot if it has more than 1 / HOT_KEY_PARTS of the rows. Fewer than HOT_KEY_PARTS keys can
# qualify, which bounds the hot key list and the replicated lookup rows regardless of data size.
HOT_KEY_PARTS = 10_000
# Compression ratios are unbounded, so a broadcast table's uncompressed size must also stay within
# this multiple of the session's broadcast threshold.
MAX_EXPANSION = 8

_FIELD_BYTES = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size as one 8-byte word per value plus string and binary contents."""
    return (
        rows.select(F.sum(_estimate_value_bytes(F.struct("*"), rows.schema))).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_FIELD_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return base_size + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                base_size,
            )
        case ArrayType(elementType=element_type):
            total = F.aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
            return F.coalesce(total, base_size)
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    return base_size


class Lookup:
    """A table with few rows per key, materialized and sized once for joins to a large table."""

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows, size_bytes = materialize_with_size(rows)
        self._keys = list(keys)
        threshold = get_broadcast_threshold(rows.sparkSession)
        self._is_small = (
            size_bytes <= threshold
            and estimate_memory_bytes(self.rows.coalesce(1))
            <= MAX_EXPANSION * threshold
        )

    def join_to(
        self,
        large_df: DataFrame,
        how: str = "inner",
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join to `large_df`, broadcasting if within the session's threshold and salting otherwise.

        Supports inner joins and all left join types. Hot keys are detected from `large_df`, or from
        `skewed_like` if given: a table with the same skew that is cheaper to compute.
        """
        if self._is_small:
            return large_df.join(F.broadcast(self.rows), self._keys, how)
        hot_keys_df = _find_hot_keys(
            large_df if skewed_like is None else skewed_like, self._keys
        )
        return _salted_join(large_df, self.rows, self._keys, hot_keys_df, how)


def split_by_size(
    rows: DataFrame, counts_df: DataFrame, key: str, max_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those whose key has a `count` of at most `max_count`, and the rest.

    The second result is None if no key in `counts_df` exceeds the limit.
    """
    large_keys = Lookup(counts_df.filter(F.col("count") > max_count).select(key), key)
    if large_keys.rows.isEmpty():
        return rows, None
    return large_keys.join_to(rows, "left_anti"), large_keys.join_to(rows, "left_semi")


def self_join_pairs(
    rows: DataFrame, keys: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Self-join on `keys`, returning the keys and every pair of members with `a < b`.

    Members of a hot key are hashed into blocks of about `block_size`, and each pair of blocks gets
    its own join key, so no single task has to generate all pairs for that key.
    """
    block_counts_df = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_size).alias("_blocks")
    )
    blocked_df = (
        Lookup(block_counts_df.filter("_blocks > 1"), *keys)
        .join_to(rows, "left")
        .fillna({"_blocks": 1})
        .withColumn("_own", F.pmod(F.xxhash64(member_col), "_blocks"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    # The join's output is far larger than its input, so avoid coalescing partitions by input size.
    # A single scalar join key stops Spark from adding its own shuffle, which AQE would coalesce.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(alias: str, row_block: str, column_block: str) -> DataFrame:
        tile_key = F.struct(
            *keys, F.col(row_block).alias("_row"), F.col(column_block).alias("_column")
        )
        tiled_df = blocked_df.select(
            *keys, F.to_json(tile_key).alias("_tile"), F.col(member_col).alias(alias)
        )
        return tiled_df.repartition(num_partitions, "_tile").hint("merge")

    joined_df = build_join_side("a", "_own", "_other").join(
        build_join_side("b", "_other", "_own").drop(*keys), "_tile"
    )
    return joined_df.filter("a < b").drop("_tile")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot `_key` with a salt count (`_salts`) proportional to its row count."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    num_salts = F.ceil(
        F.col("_rows") * HOT_KEY_PARTS / counts_df.select(F.sum("_rows")).scalar()
    )
    return materialize(
        counts_df.select(
            F.struct(*keys).alias("_key"), num_salts.alias("_salts")
        ).filter("_salts > 1")
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    how: str,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys_df), F.struct(*keys) == F.col("_key"), "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # The partition ID spreads out exact duplicates. Unlike a random salt, it is stable on retry.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)
    salted_df = with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    # Force a sort-merge join, or Spark might broadcast the lookup based on its file size.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
