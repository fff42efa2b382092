"""Command-line interface for running routine jobs from a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.importers import bias, boards, jailbreak, rag, run_tree
from tallyhouse.plans import CsvFiles, load
from tallyhouse.quality.keys import find_duplicate_keys, find_orphan_keys
from tallyhouse.quality.values import find_domain_violations, count_nulls
from tallyhouse.queries.registry import discover_queries
from tallyhouse.runtime.scratch import write_report
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.files import read_csv_in_chunks, read_folder
from tallyhouse.warehouse import Snapshot, Warehouse, create_tables

log = logging.getLogger("tallyhouse")

IMPORTERS = {
    "rag": (rag.import_aggregates, rag.AGGREGATE_FILES),
    "bias": (bias.import_summaries, bias.SUMMARY_FILES),
    "bias-details": (run_tree.import_run_tree, run_tree.RUN_TREE_FILES),
    "board": (boards.import_boards, boards.BOARD_FILES),
    "jailbreak": (jailbreak.import_results, jailbreak.JAILBREAK_FILES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if it raises a ``TallyhouseError`` or a check finds violations."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return args.run(build_session(), args) or 0
    except TallyhouseError as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A warehouse for model-evaluation results."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    subparser = add_command("query", _run_query)
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("data")
    subparser.add_argument(
        "--out", help="a new folder for the result and for whatever the query writes"
    )

    add_command("create", _run_create, "warehouse").add_argument(
        "--snapshot", help="a folder of wh_* tables to copy"
    )

    subparser = add_command("load", _run_load, "warehouse", "files", "spec")
    subparser.add_argument(
        "--pattern", default="**.csv", help="which files below the folder to load"
    )
    subparser.add_argument(
        "--strict", action="store_true", help="load nothing unless every row is sound"
    )

    add_command("import", _run_import, "warehouse", "files").add_argument(
        "tool", choices=IMPORTERS
    )
    add_command("check", _run_check, "warehouse", "out")
    add_command("sql", _run_sql, "warehouse", "statement").add_argument(
        "--out", help="a new folder for the result"
    )
    return parser


def _write_or_show(result_df: DataFrame, out_dir: str | None) -> None:
    if out_dir:
        result_df.write.parquet(f"{out_dir}/result")
    else:
        result_df.show(truncate=60)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    query = discover_queries()[args.name]
    use_out_dir = args.out and "out_dir" in inspect.signature(query).parameters
    _write_or_show(
        (
            query(spark, args.data, f"{args.out}/output")
            if use_out_dir
            else query(spark, args.data)
        ),
        args.out,
    )


def _run_create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that a warehouse lacks."""
    snapshot = Snapshot(spark, args.snapshot) if args.snapshot else None
    warehouse = create_tables(spark, args.warehouse, fill_from=snapshot)
    warehouse.row_counts().show(len(warehouse.schema), truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a table by a JSON or YAML mapping spec."""
    source = CsvFiles(read_csv_in_chunks(spark, args.files, args.pattern))
    load(
        Warehouse(spark, args.warehouse),
        source,
        _read_spec(Path(args.spec)),
        strict=args.strict,
    )


def _read_spec(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix.lower() == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError:
        raise TallyhouseError(
            "a YAML spec needs PyYAML; install it or use JSON"
        ) from None
    return yaml.safe_load(text)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the result files of an evaluation tool."""
    importer, pattern = IMPORTERS[args.tool]
    importer(Warehouse(spark, args.warehouse), read_folder(spark, args.files, pattern))


def _run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write everything that breaks the schema's constraints to a new folder."""
    warehouse = Warehouse(spark, args.warehouse)
    violations = {
        "missing_values": count_nulls(warehouse).filter("NOT passed"),
        "duplicate_keys": find_duplicate_keys(warehouse),
        "orphans": find_orphan_keys(warehouse),
        "domain_violations": find_domain_violations(warehouse),
    }
    counts = [
        write_report(df, f"{args.out}/{name}").count for name, df in violations.items()
    ]
    return int(any(counts))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the tables of a warehouse."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args.out)
