"""The command line: the three phases of a rebuild, together or one by one, and every other job by name."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from pantrylake.errors import PantryError
from pantrylake.plans.analysis import run_analysis
from pantrylake.plans.dump_changes import compare_dumps
from pantrylake.plans.extract import run_extract
from pantrylake.plans.rebuild import rebuild_catalog
from pantrylake.plans.recipe_updates import ingest_deliveries
from pantrylake.plans.sql_access import register_layers
from pantrylake.plans.transform import run_transform
from pantrylake.session import build_session
from pantrylake.sources.store import Store
from pantrylake.sources.text_files import read_lines

QUERY_PACKAGES = (
    "plans",
    "catalog",
    "ingredients",
    "nutrition",
    "retail",
    "streaming",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """The queries of one package by name: the public functions of its `queries` module."""
    module = import_module(f"pantrylake.{package}.queries")
    defined = {
        name: value
        for name, value in vars(module).items()
        if inspect.getmodule(value) is module
    }
    return {
        name: value
        for name, value in defined.items()
        if inspect.isfunction(value) and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name. Each takes a session and a dataset folder."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status: 1 if an input or the store is not as the job needs it."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except PantryError as error:
        print(f"pantrylake: {error}", file=sys.stderr)
        return 1
    return 0


def _rebuild(options: argparse.Namespace) -> None:
    """Run extract, transform and analysis in turn."""
    figures = rebuild_catalog(
        build_session(),
        options.products,
        options.recipes,
        options.store,
        options.infer_types,
    )
    _show(figures, options)


def _extract(options: argparse.Namespace) -> None:
    """Load the product dump and the recipe CSV into the raw layer."""
    store = Store(build_session(), options.store)
    _show(
        run_extract(store, options.products, options.recipes, options.infer_types),
        options,
    )


def _transform(options: argparse.Namespace) -> None:
    """Build the staging and analytical tables from the raw layer."""
    _show(run_transform(Store(build_session(), options.store), options.resume), options)


def _analyze(options: argparse.Namespace) -> None:
    """Print the nine reports over the stored tables, or write each in full to a folder of its name."""
    for name, report in run_analysis(Store(build_session(), options.store)).items():
        print(name)
        _write_or_show(report, options, name)


def _sql(options: argparse.Namespace) -> None:
    """Answer a SQL query over the eight tables of a built store, such as analytical_layer.logical_products."""
    store = Store(build_session(), options.store)
    register_layers(store)
    _write_or_show(store.spark.sql(options.statement), options)


def _compare(options: argparse.Namespace) -> None:
    """List the barcodes that were added, removed or changed between two product dumps."""
    _write_or_show(
        compare_dumps(build_session(), options.older, options.newer), options
    )


def _ingest(options: argparse.Namespace) -> None:
    """Load the new CSV files of a delivery folder line by line, and count all stored lines by status."""
    store = Store(build_session(), options.store)
    _show(
        ingest_deliveries(store, read_lines(store.spark, options.deliveries))
        .groupBy("status")
        .count(),
        options,
    )


def _run(options: argparse.Namespace) -> None:
    """Run one query on a dataset folder, and print or write its result."""
    query = get_all_queries()[options.query]
    if options.store and "store_root" not in inspect.signature(query).parameters:
        raise PantryError(
            f"{options.query} stores no tables; use --output to keep its result"
        )
    result = query(
        build_session(),
        options.data,
        **({"store_root": options.store} if options.store else {}),
    )
    _write_or_show(result, options)


def _list(_: argparse.Namespace) -> None:
    """List the queries and what each is for."""
    for package in QUERY_PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query)}")


def _write_or_show(
    rows: DataFrame, options: argparse.Namespace, subfolder: str = ""
) -> None:
    if options.output:
        rows.write.parquet(f"{options.output}/{subfolder}")
    else:
        _show(rows, options)


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pantrylake", description="Analytics for food catalogues and recipes."
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    rebuild = add(_rebuild)
    extract = add(_extract)
    transform = add(_transform)
    analyze = add(_analyze)
    sql = add(_sql)
    compare = add(_compare)
    ingest = add(_ingest)
    run = add(_run)
    add(_list)
    for command in (rebuild, extract):
        command.add_argument(
            "--products",
            required=True,
            help="the product dump: a Parquet file or folder",
        )
        command.add_argument(
            "--recipes",
            required=True,
            help="the recipes: a CSV file or a folder of them",
        )
        command.add_argument(
            "--infer-types",
            action="store_true",
            help="type further recipe columns by their values",
        )
    for command in (analyze, sql, compare, run):
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    for command in (rebuild, extract, transform, analyze, sql, ingest, run):
        command.add_argument(
            "--store",
            required=command is not run,
            help="the folder of the stored tables",
        )
    transform.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run has finished",
    )
    sql.add_argument("statement", help="the query, in Spark SQL")
    for dump in ("older", "newer"):
        compare.add_argument(dump, help=f"the {dump} dump: a Parquet file or folder")
    ingest.add_argument(
        "--deliveries",
        required=True,
        help="the folder in which recipe CSV files arrive",
    )
    run.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="QUERY",
        help="one of the names that `list` prints",
    )
    run.add_argument(
        "--data",
        required=True,
        help="the dataset: a folder with one <table>.parquet per input table",
    )
    return parser
