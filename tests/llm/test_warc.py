"""Tests for WARC round trips and random access to records in normalised archives."""

import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest

from embergrid.llm import warc
from embergrid.llm.tables import SCHEMAS
from embergrid.llm.warc_format import WarcError, format_record
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

# Synthetic records. One has a folded header and a content block that looks like a record.
RECORDS = [
    format_record({"WARC-Type": "warcinfo"}, b""),
    b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: 12\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n",
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "a:b"}, bytes(range(256)) * 9000
    ),
]


def build_expected_record(page_id, html, refers_to=None, url="a://b"):
    payload = (html or "").encode()
    record_type, body = (
        ("response", html or "") if refers_to is None else ("revisit", None)
    )
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
        url,
        body,
    )


@pytest.mark.parametrize("huge", [False, True])
def test_pages_round_trip_and_large_duplicates_become_revisits(
    request, spark, tmp_path, huge
):
    if huge:
        request.getfixturevalue("nothing_is_small")
    large, small = "é" * 500, "e" * 999
    expected = [
        build_expected_record(i, html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [
        build_expected_record(i, large, refers_to=99) for i in (None, *range(20, 90))
    ]
    expected += [build_expected_record(99, large), build_expected_record(99, large)]
    expected += [build_expected_record(100, small), build_expected_record(101, small)]
    rows = [(row[0], "a://b", large if row[4] else row[-1] or None) for row in expected]
    rows += [(102, None, "x"), (103, "a://ü\r\nWARC-Type: x", "x")]
    expected += [build_expected_record(102, "x", url="about:blank")]
    expected += [build_expected_record(103, "x", url="a://ü%0D%0AWARC-Type:%20x")]

    raw_dir = f"{tmp_path}/a 100%/whole"
    indexed_dir = f"{tmp_path}/a 100%/indexed"
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"])
    )
    assert warc.write_archives(
        pages_df, raw_dir, datetime(2024, 5, 6, tzinfo=UTC)
    ) == len(rows)
    assert warc.normalise_archives(spark, raw_dir, indexed_dir) == len(rows)
    records_df = warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    assert_same_rows(collect_rows(warc.describe_captured_pages(records_df)), expected)

    headers = [row.fields for row in records_df.select("fields").collect()]
    response_ids = {
        h["warc-record-id"] for h in headers if h["warc-type"] == "response"
    }
    assert {
        h["warc-refers-to"] for h in headers if h["warc-type"] == "revisit"
    } < response_ids
    assert {h["warc-date"] for h in headers} == {"2024-05-06T00:00:00Z"}


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    stream = b"".join(RECORDS)
    for folder, parts in {"one": [stream], "two": [stream[:30], stream[30:]]}.items():
        source_dir = tmp_path / "in" / folder
        source_dir.mkdir(parents=True)
        (source_dir / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    output_dir = tmp_path / "out"
    assert warc.normalise_archives(
        spark, f"{tmp_path}/in/*", str(output_dir)
    ) == 2 * len(RECORDS)

    sidecars = list(output_dir.glob("*.index.jsonl"))
    assert len(sidecars) == 2
    for sidecar in sidecars:
        entries = list(map(json.loads, sidecar.read_text().splitlines()))
        data = (output_dir / entries[0]["file"]).read_bytes()
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert (
            b"".join(members) == data and list(map(gzip.decompress, members)) == RECORDS
        )

    filtered_index_df = warc.read_index(spark, str(output_dir)).filter("url = 'a:b'")
    records = warc.read_records(filtered_index_df, str(output_dir)).collect()
    assert [bytes(row.payload) for row in records] == [bytes(range(256)) * 9000] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, f"{tmp_path}/in/*", str(output_dir))


def test_normalise_archive_is_idempotent(tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(RECORDS[0]))
    for _ in range(2):
        warc._normalise_archive(
            f"file:{tmp_path}/crawl.warc.gz", f"file:{tmp_path}/out", 1
        )
    assert len(list((tmp_path / "out").iterdir())) == 2


@pytest.mark.parametrize(
    "damaged",
    # Deliberately corrupted archives.
    [
        gzip.compress(RECORDS[2])[:-20],
        gzip.compress(RECORDS[2][:-20]),
        gzip.compress(RECORDS[0][:20]),
        gzip.compress(b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"),
        gzip.compress(b"<html>"),
        RECORDS[0],
    ],
    ids=[
        "cut stream",
        "cut block",
        "cut header",
        "bad length",
        "no archive",
        "not gzip",
    ],
)
def test_corrupt_archive_raises_with_file_name_and_commits_no_output(tmp_path, damaged):
    (tmp_path / "crawl.warc.gz").write_bytes(damaged)
    with pytest.raises(WarcError, match="crawl.warc.gz is damaged"):
        warc._normalise_archive(f"file:{tmp_path}/crawl.warc.gz", f"file:{tmp_path}", 1)
    assert not list(tmp_path.glob("crawl-*"))
