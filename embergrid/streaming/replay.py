"""Replays an archived table through a streaming job to backfill its outputs.

The archive is written once, as files of bounded size, to a staging directory hidden from the job.
The files are moved into the source directory in waves, which bounds batch and state size. The job
processes each wave and stops, then resumes from its checkpoint for the next.
"""

import math
import re
import uuid

from pyspark.sql import DataFrame

from embergrid.sources.filesystem import Location
from embergrid.streaming.job import StreamJob

# Maximum rows per staged file. A wave has at most one file per cluster core.
ROWS_PER_FILE = 500_000

# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def replay_feed(messages: DataFrame, job: StreamJob, min_waves: int = 2) -> DataFrame:
    """Replay feed messages in ``received_at`` order and return the job's result."""
    return _replay(
        messages.orderBy("received_at", "message_id"), "parquet", job, min_waves
    )


def replay_lines(lines: DataFrame, job: StreamJob, min_waves: int = 2) -> DataFrame:
    """Replay lines as text files, split only by size, and return the job's result."""
    return _replay(lines.select("line"), "text", job, min_waves)


def _replay(
    df: DataFrame, file_format: str, job: StreamJob, min_waves: int
) -> DataFrame:
    source_dir = Location(df.sparkSession, job.source)
    staging_dir = source_dir / f"_replay-{uuid.uuid4().hex}"
    staging_dir.make_temporary_folder()
    rows_per_file = min(max(df.count() // min_waves, 1), ROWS_PER_FILE)
    writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file)
    writer.format(file_format).save(str(staging_dir))

    files = _sort_part_files(staging_dir.names())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = min(len(files), max(min_waves, math.ceil(len(files) / num_cores)))
    for wave in range(num_waves):
        for name in files[
            wave * len(files) // num_waves : (wave + 1) * len(files) // num_waves
        ]:
            (staging_dir / name).rename(source_dir / name)
        job.catch_up(more_to_come=wave + 1 < num_waves)
    return job.result()


def _sort_part_files(names: list[str]) -> list[str]:
    matches = filter(None, map(_PART_FILE_PATTERN.match, names))
    return [
        match.string for match in sorted(matches, key=lambda m: (int(m[1]), int(m[2])))
    ]
