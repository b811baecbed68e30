"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(frame: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the rows by hashing a unique key.

    Unlike ``DataFrame.sample``, the result does not depend on partitioning. Catalyst also pushes
    the filter below any parsing, so excluded rows cost little.
    """
    return (
        frame
        if fraction >= 1
        else frame.filter(xxhash64(key) < int((2 * fraction - 1) * 2**63))
    )
