"""Run a query or job on a directory of input tables and write the result to an output directory."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from duewise.catalog import Query, all_queries
from duewise.periods import Period, parse_date
from duewise.session import get_cluster_session
from duewise.sources.stored import StoredTable

_DATE_OPTIONS = {
    dt.date: (parse_date, "yyyy-MM-dd"),
    Period: (Period.parse, "yyyy-MM-dd..yyyy-MM-dd"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exiting on invalid arguments before Spark starts or any output is written."""
    options = vars(_build_parser().parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "input", "output")
    )
    spark = get_cluster_session()
    if "output_dir" in inspect.signature(query).parameters:
        query(spark, data_dir, output_dir=output_dir, **options)
    else:
        result_df = query(spark, data_dir, **options)
        StoredTable(
            spark, f"{output_dir}/{query.__name__}", result_df.schema.toDDL()
        ).replace(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(all_queries().items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_query_options(subparser, query)
    return parser


def _add_query_options(subparser: argparse.ArgumentParser, query: Query) -> None:
    """Add a query's CLI options. Dates are required so a scheduled run can't silently reuse a default date."""
    subparser.set_defaults(query=query)
    subparser.add_argument(
        "--input", required=True, help="the folder of the input tables"
    )
    subparser.add_argument(
        "--output", required=True, help="the folder for the result tables"
    )
    for name, param in inspect.signature(query).parameters.items():
        option = f"--{name.replace('_', '-')}"
        param_type = type(param.default)
        if param_type in _DATE_OPTIONS:
            parse_fn, date_format = _DATE_OPTIONS[param_type]
            subparser.add_argument(
                option,
                type=_wrap_argument_parser(parse_fn),
                required=True,
                help=date_format,
            )
        elif param_type in (int, float):
            subparser.add_argument(
                option,
                type=param_type,
                default=param.default,
                help="default: %(default)s",
            )


def _wrap_argument_parser(parse_fn: Callable[[str], object]) -> Callable[[str], object]:
    def parse_argument(value: str) -> object:
        try:
            return parse_fn(value)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument
