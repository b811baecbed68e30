"""Tests for the corpus reports against reference SQL, on sample, edge-case and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from embergrid.llm import queries, queries_sql
from embergrid.llm.tables import read_table
from tests.llm.support import fetch_sql_rows
from tests.support import assert_same_rows, get_final_plan

QUERIES_WITH_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.contamination_report: queries_sql.CONTAMINATION_REPORT,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
# Reports without reference SQL, mapped to their input table. Each returns one row per input row.
QUERIES_WITHOUT_SQL = {
    queries.main_texts: "pages",
    queries.shard_manifest: "documents",
    queries.encoded_documents: "documents",
    queries.quality_scores: "documents",
    queries.toxicity_scores: "documents",
}


@pytest.fixture(scope="module", params=["odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    """Run the reports concurrently to save time and return a future for each report's rows."""
    with ThreadPoolExecutor(4) as pool:
        return {
            report: pool.submit(
                lambda report: report(spark, corpus_dir).collect(), report
            )
            for report in [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
        }


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(results, corpus_dir, report):
    assert_same_rows(
        results[report].result(), fetch_sql_rows(corpus_dir, QUERIES_WITH_SQL[report])
    )


@pytest.mark.parametrize("report", QUERIES_WITHOUT_SQL)
def test_report_returns_one_populated_row_per_input_row(results, corpus_dir, report):
    rows = results[report].result()
    expected_ids = fetch_sql_rows(
        corpus_dir, f"SELECT #1 FROM {QUERIES_WITHOUT_SQL[report]}"
    )
    assert_same_rows([row[:1] for row in rows], expected_ids)
    assert all(None not in row[2:] for row in rows)


def test_every_document_decodes_to_original_text(results):
    assert all(row.round_trip for row in results[queries.encoded_documents].result())


def test_manifest_records_size_checksum_and_shard_of_each_text(results, corpus_dir):
    bytes_by_id = dict(
        fetch_sql_rows(
            corpus_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
        )
    )
    for row in results[queries.shard_manifest].result():
        text_bytes = bytes_by_id[row.doc_id]
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)


def test_training_labels_exclude_held_out_fold(spark, small_dir):
    labelled_ids = {
        row.doc_id for row in read_table(spark, small_dir, "labels").collect()
    }
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, small_dir).collect()
    }
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(b"%d" % doc_id) % 5
    }


@pytest.mark.parametrize(
    "report", [queries.main_texts, queries.quality_scores, queries.encoded_documents]
)
def test_plan_has_single_python_udf_pass_and_no_shuffle(spark, small_dir, report):
    plan = get_final_plan(report(spark, small_dir))
    assert len(re.findall("ArrowEvalPython", plan)) == 1 and "Exchange" not in plan
