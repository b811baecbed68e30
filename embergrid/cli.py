"""Command-line interface. Takes an output prefix, then task names, each with its input paths."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from embergrid.jobs.tasks import ANALYSES, Task, TaskError, run_tasks


def split_tasks(tokens: Sequence[str]) -> list[Task]:
    """Group tokens into tasks, starting a new one at a task name or after a complete task."""
    tasks: list[Task] = []
    for token in tokens:
        if not tasks or tasks[-1].is_complete or token.lower() in ANALYSES:
            tasks.append(Task(token, ()))
        else:
            tasks[-1] = Task(tasks[-1].name, (*tasks[-1].paths, token))
    return tasks


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested tasks and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="embergrid", description="Find hot zones and hot cells in taxi trip files."
    )
    parser.add_argument(
        "output_prefix", help="task i overwrites the folder <output_prefix><i>"
    )
    parser.add_argument(
        "tasks",
        nargs="+",
        help=" or ".join(
            f"'{name} {' '.join(a.inputs).upper()}'" for name, a in ANALYSES.items()
        ),
    )
    parser.add_argument(
        "--on-error",
        choices=["fail", "drop"],
        default="fail",
        help="what a malformed point, time or rectangle does (default: %(default)s)",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("embergrid").getOrCreate()
    try:
        run_tasks(spark, args.output_prefix, split_tasks(args.tasks), args.on_error)
    except TaskError as error:
        print(f"embergrid: {error}", file=sys.stderr)
        return 2
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        message = error.getMessageParameters()["errorMessage"]
        print(
            f"embergrid: {message} (--on-error drop skips such lines)", file=sys.stderr
        )
        return 1
    return 0
