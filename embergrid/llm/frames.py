"""Join and key helpers shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
)

from embergrid.operators.joins import key_hash, salted_join
from embergrid.sources.scratch import Measured, checkpoint, measured

# Text processing tasks are memory-intensive, so only small tables are broadcast.
BROADCAST_BYTES = 16 * 2**20
# Maximum Bloom filter size in 64-bit words. As a table, its memory use matches the broadcast limit.
SIEVE_WORDS = 2**19
_SIEVE_BITS_PER_KEY = 3
# Above this load, the Bloom filter's false positive rate would exceed 50%.
_MOST_KEYS_PER_WORD = 32


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used in place of the text in shuffles."""
    return unhex(sha2(null_to_empty(text), 256))


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    ``lookup`` is eagerly materialised and its size is measured. It is broadcast if it is small;
    otherwise both sides are shuffled and hot keys are salted.
    """
    return _broadcast_or_salted_join(rows, measured(lookup), keys, how)


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`skew_safe_join`, optimised for wide, mostly unmatched ``rows`` (e.g. texts).

    If ``lookup`` is too large to broadcast, only the candidates from :func:`split_by_bloom_filter`
    are shuffled. A ``left`` or ``left_anti`` join then scans ``rows`` again for the remaining rows.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(
            f"A sparse join is inner, left_semi, left or left_anti, not {how!r}"
        )
    measured_lookup = measured(lookup)
    if measured_lookup.bytes <= BROADCAST_BYTES:
        return _broadcast_or_salted_join(rows, measured_lookup, keys, how)
    candidates, unmatched = split_by_bloom_filter(rows, measured_lookup, keys)
    joined = salted_join(candidates, measured_lookup.frame, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, lookup: Measured, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and definite non-matches, without shuffling them.

    The keys of ``lookup`` are inserted into a size-bounded blocked Bloom filter (Putze et al.,
    2007). Its false positive rate is 1 in 700 at a million keys and 1 in 5 at ten million. Above
    16 million keys the filter is skipped and all rows are returned as candidates.
    """
    if lookup.rows > _MOST_KEYS_PER_WORD * SIEVE_WORDS:
        return rows, rows.limit(0)
    hashed_key = key_hash(rows, lookup.frame, keys)
    word_index = pmod(hashed_key, lit(SIEVE_WORDS))
    offsets = (
        shiftrightunsigned(hashed_key, 58 - 6 * i) % 64
        for i in range(_SIEVE_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    )
    mask = reduce(Column.bitwiseOR, bits)
    nonzero_words = lookup.frame.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    bitset = broadcast(checkpoint(nonzero_words))
    might_match = (bitset["_word"] == word_index) & (
        bitset["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bitset, might_match, "left_semi"), rows.join(
        bitset, might_match, "left_anti"
    )


def _broadcast_or_salted_join(
    rows: DataFrame, lookup: Measured, keys: Sequence[str], how: str
) -> DataFrame:
    if lookup.bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup.frame), list(keys), how)
    return salted_join(rows, lookup.frame, keys, how)


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`pack_rows` and add ``columns``, replacing existing columns of the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in field_names),
        *(column.alias(name) for name, column in columns.items()),
    )
