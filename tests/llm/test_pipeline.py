"""Tests that each pipeline stage removes exactly the expected documents."""

import pytest
from pyspark.sql.functions import col, count, lit

import corpus_pipeline
from embergrid.llm import pieces
from embergrid.llm.piece_vocabulary import load_vocabulary
from embergrid.llm.tables import SCHEMAS, read_table
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    are_conflicting_columns_preserved,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.test_executor_loss import drop_shuffle_output_and_cached_blocks

CLEAN_TEXTS_SQL = """
SELECT any_value(text ORDER BY doc_id) FROM documents JOIN labels USING (doc_id)
WHERE quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 2000
GROUP BY text[300:330] HAVING count(*) = 1 ORDER BY min(doc_id) LIMIT 4
"""


def test_each_stage_drops_expected_documents_despite_executor_loss(
    spark, medium_dir, tmp_path
):
    first, second, third, fourth = (
        text for (text,) in fetch_sql_rows(medium_dir, CLEAN_TEXTS_SQL)
    )
    benchmark_text = read_table(spark, medium_dir, "benchmark").first().text
    # Synthetic documents, keyed by the stage that must remove them.
    texts_by_stage = {
        None: [first, second],
        "toxicity": [f"{third} stupid idiot and worthless moron"],
        "quality": [None, "", " \n", "WIN!! " * 200],
        "near_duplicates": [first, f"{second} And so on."],
        "decontamination": [f"{fourth}\n{benchmark_text}"],
    }
    cases = [(stage, text) for stage, texts in texts_by_stage.items() for text in texts]
    rows = [(doc_id, text, "en") for doc_id, (_, text) in enumerate(cases)] + [
        (0, first, None)
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["documents"])
    )

    columns, remaining_ids = docs_df.columns, set(range(len(cases)))
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        result_df = stage(spark, docs_df, medium_dir)
        drop_shuffle_output_and_cached_blocks(spark)
        result_df.write.parquet(f"{tmp_path}/{stage_name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        remaining_ids = {
            doc_id for doc_id in remaining_ids if cases[doc_id][0] != stage_name
        }
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, stage_name

    decoded_rows = sorted(pieces.decode(docs_df, load_vocabulary()).collect())
    assert [row.text for row in decoded_rows] == [
        first,
        second,
    ] and are_conflicting_columns_preserved(decoded_rows)


def test_end_to_end_run_retains_most_clean_documents_and_few_others(
    spark, odd_corpus_dir
):
    retained_df = corpus_pipeline.run(spark, odd_corpus_dir).select(
        "doc_id", lit(1).alias("kept")
    )
    labelled_df = (
        read_table(spark, odd_corpus_dir, "labels")
        .dropna()
        .join(retained_df, "doc_id", "left")
    )
    is_clean = (col("quality") == 1) & (col("toxic") == 0)
    retention_rates = dict(
        labelled_df.groupBy(is_clean).agg(count("kept") / count("*")).collect()
    )
    assert retention_rates[True] > 0.75 and retention_rates[False] == pytest.approx(
        0, abs=0.2
    )


def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result_df.isEmpty() and {"doc_id", "ids"} <= set(result_df.columns)
