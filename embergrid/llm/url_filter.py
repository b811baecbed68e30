"""Allows or blocks URLs by any number of host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form
an interval in sort order. These intervals are either nested or disjoint. Rules and URLs are sorted
together, and a sweep line pushes each rule at the start of its interval and pops it at the end, so
the stack at each URL holds exactly the matching rules. The first sweep matches each URL to rule
hosts, and the second matches it to the rule paths of those hosts.

Implemented entirely with Spark expressions. A URL is never compared with a non-matching rule.
"""

import string
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    getbit,
    inline,
    left,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    right,
    shiftrightunsigned,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
)

from embergrid.llm.frames import skew_safe_join, null_to_empty, pack_rows, unpack_rows
from embergrid.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_LEVELS_PER_WORD = 63


def url_host(url: Column | str) -> Column:
    """Extracts the ASCII-lowercased host, or an empty string if there is none.

    The host runs from after the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extracts the path after the host, up to ``?`` or ``#``, or an empty string if there is none."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Builds the table for :func:`apply_url_rules` from a short list of (verdict, host, path)."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Adds ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. The longest rule takes precedence, then
    the longer host, then block over allow. If no rule matches, or the URL is null or lacks ``://``,
    ``rule`` is null and the verdict is ``default``. A port or user name counts as part of the host.

    A rule without a path matches all paths. A rule without a host or verdict is ignored, and an
    unknown verdict raises an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {default!r}")
    rules = checkpoint(_normalise_rules(rules))
    packed_pages = pack_rows(pages, host=url_host("url"), path=url_path("url"))

    distinct_urls = (
        packed_pages.select("host", "path")
        .distinct()
        .withColumn("key", _host_key("host"))
    )
    host_matches = _match_prefixes(
        checkpoint(distinct_urls), rules.select(_host_key("host").alias("key"))
    )
    rule_host = right("host", F.length("prefix") - 1)
    candidates = host_matches.withColumn("prefix", explode("stack")).select(
        "host", "path", _path_key(rule_host, "path").alias("key")
    )
    keyed_rules = rules.select(
        _path_key("host", "path").alias("key"),
        F.length("host").alias("host_length"),
        concat("host", "path").alias("rule"),
        "verdict",
    )
    longest_path_matches = (
        _match_prefixes(candidates, keyed_rules.select("key"))
        .filter(size("stack") > 0)
        .select("host", "path", element_at("stack", -1).alias("key"))
    )
    best_matches = (
        skew_safe_join(longest_path_matches, keyed_rules, ["key"])
        .groupBy("host", "path")
        .agg(
            F.max(struct(F.length("rule"), "host_length", "rule", "verdict")).alias(
                "best"
            )
        )
        .select("host", "path", "best.rule", "best.verdict")
    )
    return unpack_rows(
        skew_safe_join(packed_pages, best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Drops incomplete rules and deduplicates by host and path, with block overriding allow."""
    unknown_verdict_error = raise_error(
        concat(lit("Unknown verdict in a URL rule: "), "verdict")
    )
    verdict = col("verdict")
    is_block = when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        unknown_verdict_error
    )
    return (
        rules.filter((col("host") != "") & verdict.isNotNull())
        .groupBy(
            _lower_ascii("host").alias("host"), null_to_empty("path").alias("path")
        )
        .agg(when(bool_or(is_block), BLOCK).otherwise(ALLOW).alias("verdict"))
    )


def _host_key(host: str) -> Column:
    """Reverses the host's labels, so ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot prevents ``org.example`` from matching ``org.examples``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host: Column | str, path: str) -> Column:
    """Concatenates host and path with a separator that cannot occur in a URL host."""
    return concat(host, lit("?"), path)


def _match_prefixes(urls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Returns each ``host`` and ``path`` with the ``stack`` of prefixes of its ``key``, shortest first.

    All entries on a stack are prefixes of the same key, so their lengths identify them. The stack
    is therefore a bitset with one bit per distinct length, a push or pop flips one bit, and the
    sweep is a running XOR. Each range partition is swept by its own task, starting from the XOR of
    all preceding partitions. The sort key includes the path, so one host's URLs can span many
    partitions.
    """
    prefixes = prefixes.distinct().withColumn("length", F.length("key"))
    lengths = sorted(
        row.length for row in prefixes.select("length").distinct().collect()
    )
    length_batches = batched(lengths or [0], _LEVELS_PER_WORD)
    bitset_words = {
        f"word_{index}": lit(list(batch)) for index, batch in enumerate(length_batches)
    }

    binary_key = col("key").cast("binary")
    endpoints = explode(
        array(binary_key, concat(binary_key, lit(_UPPER_BOUND_SENTINEL)))
    )
    toggle_masks = [
        _bit_mask(array_position(batch, col("length"))).alias(w)
        for w, batch in bitset_words.items()
    ]
    events = prefixes.select(endpoints.alias("at"), *toggle_masks).unionByName(
        urls.withColumns({"at": binary_key, **dict.fromkeys(bitset_words, lit(0))}),
        allowMissingColumns=True,
    )
    # Push events have a null host, so they sort before URLs with the same key. Range partition
    # bounds are sampled, so checkpoint to give both downstream branches the same partitioning.
    sort_keys = ["at", "host", "path"]
    partitioned = events.repartitionByRange(*sort_keys)
    partitioned = checkpoint(partitioned.withColumn("range", spark_partition_id()))

    cross_partition_window = Window.orderBy("range")
    initial_masks = (
        partitioned.groupBy("range")
        .agg(*(bit_xor(word).alias(word) for word in bitset_words))
        .select(
            "range",
            *(
                bit_xor(w)
                .over(cross_partition_window)
                .bitwiseXOR(col(w))
                .alias(f"open_{w}")
                for w in bitset_words
            ),
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_masks = partitioned.join(broadcast(initial_masks), "range").withColumns(
        {
            w: bit_xor(w).over(running_window).bitwiseXOR(col(f"open_{w}"))
            for w in bitset_words
        }
    )
    active_lengths = concat(
        *(_filter_by_mask(batch, col(word)) for word, batch in bitset_words.items())
    )
    stack = transform(active_lengths, lambda length: left("key", length))
    return with_masks.filter(col("key").isNotNull()).select(
        "host", "path", stack.alias("stack")
    )


def _bit_mask(position: Column) -> Column:
    """Returns a mask with the bit at the 1-based ``position`` set, or 0 if ``position`` is 0."""
    one = lit(1).cast("long")
    return shiftrightunsigned(call_function("shiftleft", one, position.cast("int")), 1)


def _filter_by_mask(values: Column, mask: Column) -> Column:
    return F.filter(values, lambda _, position: getbit(mask, position) == 1)
