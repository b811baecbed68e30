"""Discovers the built-in analyses and runs one by name from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans import (
    cells,
    density,
    estimates,
    files,
    fleet,
    history,
    records,
    statements,
    stores,
    streams,
    zones,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    files,
    records,
    zones,
    cells,
    history,
    density,
    fleet,
    estimates,
    statements,
    stores,
    streams,
)


def get_all_plans() -> dict[str, Plan]:
    """Returns the public functions of the plan modules, keyed by name and in module order."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Runs one analysis over a data folder and writes its result as Parquet."""
    plans = get_all_plans()
    summaries = (
        f"  {name}: {plan.__doc__.splitlines()[0]}" for name, plan in plans.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m embergrid.plans",
        description=main.__doc__,
        epilog="\n".join(["analyses:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("analysis", choices=plans, metavar="analysis")
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(arguments)

    spark = SparkSession.builder.appName("embergrid").getOrCreate()
    plans[args.analysis](spark, args.data_dir).write.parquet(args.output)
