"""Tests for the file-based batch jobs and the CLI."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from embergrid.cli import main
from embergrid.jobs import backfill, ingest
from embergrid.jobs.heatmap import write_heatmap
from embergrid.operators.zones import sort_zones
from embergrid.plans import files_sql, inputs
from embergrid.sources import text_files
from tests.support import (
    assert_same_rows,
    with_read_counter,
    create_points_df,
    collect_rows,
    fetch_sql_rows,
    create_trips_df,
    read_output_lines,
)

# Synthetic trips. The two MALFORMED_LINES are deliberately corrupted.
VALID_LINES = [
    "a;2009-01-15 13:05:00;b;c;d;(-73.985,40.755);e",
    '"a; night";"2009-01-15 00:05:00";b;c;d;"(-73.985,40.755)"',
    "a;2010-02-20 10:00:00;b;c;d;(-74.2,40.6);e;f;g;h;i;j;k",
    "",
]
MALFORMED_LINES = ["a;2009-01-15 13:05:00;b", "a;yesterday;b;c;d;(-74.2,40.6)"]
ZONE_LINES = [
    "-74.3,40.5,-74.1,40.7\tharbour",
    " -74,40.7,-73.9,40.8 ",
    "",
    "-74.3,40.5,-74.1,40.7",
]
EDGE_CASE_FILE_NAMES = [
    "é" * 250,
    "é" * 249 + "e",
    "a\nb.csv",
    "a\r\n\r",
    '"a",\\',
    "../*",
    "#",
    " ",
    "",
    "😀",
]


@pytest.fixture
def folder(tmp_path):
    """Write input files to a directory whose name contains a space and part of a task name."""
    input_dir = tmp_path / "my analysis"
    input_dir.mkdir()
    contents = {
        "good": VALID_LINES,
        "dirty": VALID_LINES + MALFORMED_LINES,
        "zones": ZONE_LINES,
    }
    for name, lines in contents.items():
        (input_dir / f"{name}.csv").write_text("\r\n".join(lines))
    return input_dir


def test_sort_order_is_preserved_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text_col = concat(F.hash("id"), lit(',"\\,é'))
    counts_df = session.range(3000).select(text_col, "id").toDF("rectangle", "hotness")
    text_files.write_result(sort_zones(counts_df), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    result_df = text_files.read_numbered_result(
        spark, str(tmp_path), "rectangle string, hotness bigint"
    )
    assert collect_rows(result_df) == [
        (i, *row) for i, row in enumerate(sorted(collect_rows(counts_df)), start=1)
    ]


def test_cli_writes_each_task_to_numbered_output_directory(spark, folder):
    trips_path = f"{folder}/dirty.csv"
    zones_glob = f"{folder}/zon*.csv"
    args = ["HotCellAnalysis", trips_path, "hotzoneanalysis", trips_path, zones_glob]
    assert main(["--on-error", "drop", f"{folder}/out", *args]) == 0
    assert read_output_lines(folder / "out0")[0] == "-7399,4075,15"
    assert read_output_lines(folder / "out1")[1] == '"-74.3,40.5,-74.1,40.7",4'


def test_cli_reports_unknown_task(spark, folder, capsys):
    assert main([f"{folder}/out", "coldcellanalysis", f"{folder}/good.csv"]) == 2
    assert "'coldcellanalysis' is no task name" in capsys.readouterr().err


def test_cli_reports_unknown_second_task_after_running_first(spark, folder, capsys):
    args = [
        "hotcellanalysis",
        f"{folder}/good.csv",
        "hotspotanalysis",
        f"{folder}/good.csv",
    ]
    assert main([f"{folder}/out", *args]) == 2
    assert "Task 1: 'hotspotanalysis' is no task name" in capsys.readouterr().err
    assert read_output_lines(folder / "out0")[0] == "-7399,4075,15"


def test_cli_reports_malformed_line(spark, folder, capsys):
    args = ["hotzoneanalysis", f"{folder}/dirty.csv", f"{folder}/zones.csv"]
    assert main([f"{folder}/out", *args]) == 1
    assert "embergrid: Malformed point in pickup_point: null" in capsys.readouterr().err


def test_ingest_quarantines_malformed_rows_and_overwrites_on_rerun(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output_dir = f"{folder}/out"
    for _ in range(2):
        ingest.ingest_lines(
            text_files.read_trip_lines(session, f"{folder}/dirty.csv"), output_dir
        )
    months = sorted(
        row.month for row in ingest.read_pickups(spark, output_dir).collect()
    )
    assert months == [date(2009, 1, 1), date(2009, 1, 1), date(2010, 2, 1)]
    assert_same_rows(
        ingest.read_quarantine(spark, output_dir).collect(),
        [
            (
                "dirty.csv",
                datetime(2009, 1, 15, 13, 5),
                None,
                None,
                MALFORMED_LINES[0],
                "bad_point",
            ),
            ("dirty.csv", None, -74.2, 40.6, MALFORMED_LINES[1], "bad_time"),
        ],
    )
    ingest.ingest_lines(
        text_files.read_trip_lines(session, f"{folder}/good.csv"), output_dir
    )
    assert ingest.read_quarantine(spark, output_dir).isEmpty()


def test_heatmap_overwrite_removes_stale_levels(spark, tmp_path):
    write_heatmap(create_points_df(spark, [(1, 1)]), str(tmp_path), levels=5)
    tiles_df = write_heatmap(
        create_points_df(spark, [(-2.5, 0.5)]), str(tmp_path), step=1, levels=2
    )
    assert sorted(collect_rows(tiles_df)) == [(0, -3, 0, 1, 1.0), (1, -2, 0, 1, 1.0)]


def test_backfill_reprocesses_only_incomplete_files(
    spark, small_dir, tmp_path, monkeypatch
):
    trips_df = inputs.trips(spark, small_dir)
    output_dir = str(tmp_path)

    def interrupt_january_write(results_df, path, **kwargs):
        if not results_df.filter("source_file = 'trips_2012-01.csv'").isEmpty():
            partial_output_dir = Path(
                backfill.result_folder(output_dir, "trips_2012-01.csv")
            )
            partial_output_dir.mkdir()
            (partial_output_dir / "part-00000.csv").write_text(
                "trips_2012-01.csv,1,0,0,0,0.0\n"
            )
            raise KeyboardInterrupt
        text_files.write_results(results_df, path, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "write_results", interrupt_january_write)
        backfill.backfill_hot_cells(trips_df, output_dir, files_per_write=3)
    assert backfill.read_backfill(spark, output_dir).count() == 3 * 50

    reprocessed_files = backfill.backfill_hot_cells(
        trips_df, output_dir, files_per_write=2
    )
    assert reprocessed_files == [
        "trips_2012-01.csv",
        "trips_2012-02.csv",
        "trips_2012-03.csv",
    ]
    assert backfill.backfill_hot_cells(trips_df, output_dir) == []
    expected = fetch_sql_rows(small_dir, files_sql.MONTHLY_HOT_CELLS_BACKFILL)
    assert_same_rows(backfill.read_backfill(spark, output_dir).collect(), expected)
    lines = read_output_lines(backfill.result_folder(output_dir, reprocessed_files[0]))
    assert [int(line.split(",")[1]) for line in lines] == list(range(1, 51))


def test_multi_file_backfill_scans_twice_and_preserves_edge_case_names(spark, tmp_path):
    names = EDGE_CASE_FILE_NAMES + [
        f"{number}.csv" for number in range(100 - len(EDGE_CASE_FILE_NAMES))
    ]
    pickup = {"pickup_time": "2012-01-05 13:05:09", "pickup_point": "(-73.985,40.755)"}
    rows = [pickup | {"source_file": name} for name in names * 2] + [
        {"source_file": "unusable"}
    ]
    trips_df, rows_read = with_read_counter(create_trips_df(spark, rows))
    assert (
        len(backfill.backfill_hot_cells(trips_df, str(tmp_path), files_per_write=40))
        == 101
    )
    assert rows_read.value == 2 * len(rows)
    result_df = backfill.read_backfill(spark, str(tmp_path)).drop("g_score")
    assert sorted(collect_rows(result_df)) == sorted(
        (name, 1, -7399, 4075, 5) for name in names
    )
    assert backfill.backfill_hot_cells(trips_df, str(tmp_path)) == []
