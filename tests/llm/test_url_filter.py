"""Tests for sweep-based URL rule matching against brute force. All hosts are fictitious."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from embergrid.llm.queries import URL_RULES
from embergrid.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    are_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, create_texts_df


def brute_force_url_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
    return url, host, path, rule, verdict


def test_returns_expected_hosts_paths_and_verdicts(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://internet/", "internet", "/", None, ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("://net/://org/fr/", "net", "/://org/fr/", "net/", BLOCK),
        ("x://É.org/fr/\n\U0010ffff", "É.org", "/fr/\n\U0010ffff", "org/fr/", ALLOW),
        ("x://net/" + "a" * 50_000, "net", "/" + "a" * 50_000, "net/", BLOCK),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages_df = with_conflicting_columns(
        create_texts_df(spark, "url", [row[0] for row in expected])
    )
    rows = apply_url_rules(
        pages_df.withColumn("Host", lit(1)), create_rule_table(spark, URL_RULES)
    ).collect()
    assert are_conflicting_columns_preserved(rows)
    assert_same_rows([(row.url, *row[-4:]) for row in rows], expected)


def test_nested_rules_match_brute_force_across_range_partitions(
    spark, nothing_is_small
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)

    def generate_host_and_path(max_host_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_host_labels))
        )
        return host, "".join(rng.choices("/a", k=rng.randint(0, max_path_length)))

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3, 4)) for _ in range(150)
    ]
    rules += [(ALLOW, "b", "/" * length) for length in range(1, 140)]
    urls = ["http://{}/{}".format(*generate_host_and_path(4, 5)) for _ in range(600)]
    urls += ["http://a.b" + "/" * length for length in range(150)]
    invalid_rules = [(ALLOW, None, "/"), (ALLOW, "", ""), (None, "a", "")]
    rules_df = create_local_dataframe(
        session, rules + invalid_rules, "verdict string, host string, path string"
    )
    verdicts_df = apply_url_rules(
        create_texts_df(session, "url", urls), rules_df, default=BLOCK
    )
    assert_same_rows(
        collect_rows(verdicts_df), [brute_force_url_verdict(url, rules) for url in urls]
    )


def test_empty_rule_table_returns_default_verdict(spark):
    verdicts_df = apply_url_rules(
        create_texts_df(spark, "url", ["a://b/c"]), create_rule_table(spark, [])
    )
    assert collect_rows(verdicts_df) == [("a://b/c", "b", "/c", None, ALLOW)]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="Unknown verdict in a URL rule: deny"):
        apply_url_rules(
            create_texts_df(spark, "url", []),
            create_rule_table(spark, [("deny", "a", "/")]),
        )
