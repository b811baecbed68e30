"""Equi-joins that broadcast tables measured to be small and otherwise salt skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from embergrid.sources.scratch import Measured, checkpoint

BROADCAST_BYTES = 128 * 2**20

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 500_000
# Salting threshold for the right side of a many-to-many join, whose rows multiply the left side's.
PARTNERS_PER_SALT = 2_000
# Expected number of sampled rows for a key at the salting threshold.
_SAMPLED_ROWS_PER_SALT = 100
# Only the most frequent keys are salted; any other has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 50_000
# Salts are hash-partitioned, so a few per partition balance the load; more only add replication.
_SALTS_PER_PARTITION = 8
# A stream cannot be sampled in advance, so every key gets this many salts.
_STREAM_SALTS = 8


def fits_broadcast(size_in_bytes: float) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


def key_hash(one: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the tables' common types so that equal keys hash equally."""
    common_schema = one.select(*keys).union(other.select(*keys)).schema
    return xxhash64(
        *(col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )


def lookup_join(
    rows: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(lookup.bytes):
        return rows.join(broadcast(lookup.frame), list(keys), how)
    return salted_join(rows, lookup.frame, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the skewed keys of ``rows``.

    Rows with a skewed key are distributed over several salts, and the matching ``lookup`` rows are
    replicated to each. Skew is detected by sampling, which affects partitioning but not the result.
    """
    if rows.isStreaming:
        return _join_streaming(rows, lookup, keys, how)
    key = key_hash(rows, lookup, keys)
    rows, lookup, salt_cols = _salt_join_inputs(
        rows, lookup, key, _detect_skewed_keys(rows, key, ROWS_PER_SALT), "_salt"
    )
    return _shuffle_join(rows, lookup, keys, salt_cols, how)


def many_to_many_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], partner_bytes: int
) -> DataFrame:
    """Run an inner join like :func:`lookup_join`, handling skew on either or both sides."""
    if fits_broadcast(partner_bytes):
        return rows.join(broadcast(right), list(keys))
    if rows.isStreaming:
        return _join_streaming(rows, right, keys, "inner")
    key = key_hash(rows, right, keys)
    left_skewed_keys = _detect_skewed_keys(rows, key, ROWS_PER_SALT)
    right_skewed_keys = _detect_skewed_keys(right, key, PARTNERS_PER_SALT)
    rows, right, left_salt_cols = _salt_join_inputs(
        rows, right, key, left_skewed_keys, "_salt"
    )
    right, rows, right_salt_cols = _salt_join_inputs(
        right, rows, key, right_skewed_keys, "_partner_salt"
    )
    return _shuffle_join(rows, right, keys, left_salt_cols + right_salt_cols, "inner")


def _join_streaming(
    stream: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salted = stream.withColumn(
        "_salt", pmod(F.hash(*stream.columns), lit(_STREAM_SALTS))
    )
    replicated = table.withColumn("_salt", explode(lit(list(range(_STREAM_SALTS)))))
    return _shuffle_join(salted, replicated, keys, ["_salt"], how)


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: list[str], how: str
) -> DataFrame:
    # The hint keeps Spark from broadcasting an exploded side, whose size it underestimates.
    return left.join(right.hint("merge"), [*keys, *salts], how).drop(*salts)


def _detect_skewed_keys(rows: DataFrame, key: Column, rows_per_salt: int) -> DataFrame:
    """Return each skewed key's hash and salt count, checkpointed so that both join sides agree."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(count("*") / (fraction * rows_per_salt))
    return checkpoint(
        rows.sample(fraction=fraction, seed=0)
        .groupBy(key.alias("_key"))
        .agg(
            least(num_salts, lit(_SALTS_PER_PARTITION * num_partitions)).alias("_salts")
        )
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def _salt_join_inputs(
    skewed: DataFrame,
    other: DataFrame,
    key: Column,
    skewed_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign one salt to each ``skewed`` row and replicate ``other`` rows for their key's salts."""
    if skewed_keys.isEmpty():
        return skewed, other, []

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", key).join(broadcast(skewed_keys), "_key", "left")

    num_salts = coalesce("_salts", lit(1))
    # Hash instead of rand() so task retries are deterministic. The partition ID spreads duplicates.
    hashable_cols = (
        name for name, dtype in skewed.dtypes if not re.search("map<|variant", dtype)
    )
    row_salt = pmod(xxhash64(*hashable_cols, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        with_salt_count(skewed).select(*skewed.columns, row_salt.alias(salt_col)),
        with_salt_count(other).select(*other.columns, all_salts.alias(salt_col)),
        [salt_col],
    )
