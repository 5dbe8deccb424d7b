"""Command-line interface. Run `python -m haulsight --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulsight.documents.library import (
    EXTRACTION_REPORT,
    search_passages,
    build_layout_library,
    build_library,
)
from haulsight.loading import loader
from haulsight.loading.quality import count_table_rows
from haulsight.plans.catalog import QUERIES
from haulsight.schemas import TABLES
from haulsight.search.index import LEARNED, SearchIndex
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.session import get_session
from haulsight.sources.stage import Stage
from haulsight.sources.store import Store
from haulsight.warranty.audit import (
    EXPECTED_COUNTS,
    audit_warranty,
    run_gated_audit,
    read_stored_tables,
)


def audit(spark: SparkSession, stage: str, store: str) -> DataFrame:
    """Reload the five tables from staged CSV files and rank the dealers by warranty share."""
    return audit_warranty(spark, stage, store)


def validate(spark: SparkSession, stage: str) -> DataFrame:
    """Report which staged CSV files would fail to load, and where the errors are."""
    return loader.validate_stage(Stage(spark, stage))


def load(spark: SparkSession, stage: str, store: str) -> DataFrame:
    """Append the staged CSV files that have not been loaded yet."""
    table_store = Store(spark, store)
    load_results = loader.load_new_files(Stage(spark, stage), table_store)
    return loader.summarise_run(
        load_results, count_table_rows(read_stored_tables(table_store))
    )


def copy(
    spark: SparkSession, stage: str, store: str, table: str, pattern: str, headers: int
) -> DataFrame:
    """Append the staged CSV files that match a path or pattern to a named table."""
    table_store = Store(spark, store)
    target = _TABLES_BY_NAME[table]
    return loader.count_rows_by_file(
        table_store,
        target,
        loader.load_matching_files(
            Stage(spark, stage), table_store, target, pattern, headers
        ),
    )


def gate(
    spark: SparkSession, stage: str, store: str, expect: Sequence[tuple[str, str]]
) -> DataFrame:
    """Reload the five tables, and write the dealer ranking only if their row counts match the expected values."""
    expected_counts = EXPECTED_COUNTS | {
        _TABLES_BY_NAME[name.upper()].name: int(count) for name, count in expect
    }
    return run_gated_audit(Stage(spark, stage), Store(spark, store), expected_counts)


def index(
    spark: SparkSession, stage: str, store: str, layout: bool, meaning: bool
) -> DataFrame:
    """Extract, chunk and index the staged PDFs, and report their text lengths."""
    library_store = Store(spark, store)
    if layout or meaning:
        build_layout_library(
            {"stage": Stage(spark, stage)},
            library_store,
            vectors=LEARNED if meaning else None,
        )
    else:
        build_library(Stage(spark, stage), library_store)
    return library_store.read(EXTRACTION_REPORT)


def search(
    spark: SparkSession,
    store: str,
    question: str,
    limit: int,
    where: Sequence[tuple[str, str]],
) -> DataFrame:
    """Search a stored index for the passages that best match a question."""
    return search_passages(
        SearchIndex(Store(spark, store).snapshot()),
        question,
        limit=limit,
        where=dict(where),
    )


def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run Spark SQL over the tables of a store."""
    Store(spark, store).create_views()
    return spark.sql(statement)


def query(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a predefined query over a directory of Parquet tables."""
    return QUERIES[name](spark, dataset)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_TABLES_BY_NAME = {table.name: table for table in TABLES}
_KEY_VALUE_OPTION = {"type": _setting, "action": "append", "default": []}

_ARGUMENTS = {
    "table": {"type": str.upper, "choices": list(_TABLES_BY_NAME)},
    "pattern": {"help": "a path below the stage, in which * stands for any characters"},
    "--headers": {
        "type": int,
        "default": 1,
        "help": "the number of header records to skip",
    },
    "--expect": {
        **_KEY_VALUE_OPTION,
        "metavar": "TABLE=ROWS",
        "help": "a count that differs from the standard one",
    },
    "--layout": {
        "action": "store_true",
        "help": "extract Markdown, and cut chunks at its headings",
    },
    "--meaning": {
        "action": "store_true",
        "help": "as --layout, and learn vectors so that searches weigh meaning too",
    },
    "--where": {
        **_KEY_VALUE_OPTION,
        "metavar": "ATTRIBUTE=VALUE",
        "help": "a value that the passages must have",
    },
    "stage": {"help": "the folder of staged files"},
    "store": {"help": "the folder of the stored tables"},
    "question": {},
    "--limit": {"type": int, "default": DEFAULT_HITS, "help": "the number of passages"},
    "statement": {},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "dataset": {"help": "the folder that holds <table>.parquet"},
}

_COMMANDS = {
    audit: ("stage", "store"),
    validate: ("stage",),
    load: ("stage", "store"),
    copy: ("stage", "store", "table", "pattern", "--headers"),
    gate: ("stage", "store", "--expect"),
    index: ("stage", "store", "--layout", "--meaning"),
    search: ("store", "question", "--limit", "--where"),
    sql: ("store", "statement"),
    query: ("name", "dataset"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    if not options:
        print(
            *(
                f"{name:32}{inspect.getdoc(query_fn)}"
                for name, query_fn in QUERIES.items()
            ),
            sep="\n",
        )
        return
    command, output_path, num_rows = (
        options.pop(name) for name in ("command", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulsight").setLevel(logging.INFO)
    result_df = command(SparkSession.getActiveSession() or get_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulsight", description="Warranty analytics and document search on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="the number of rows to print otherwise"
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
