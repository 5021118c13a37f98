"""Turn general-ledger exports into a French statutory audit file, or report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from grandlivre import schemas
from grandlivre.catalog import discover_reports
from grandlivre.operators.layout import OpeningEntry
from grandlivre.operators.lookups import UNMAPPED_PREFIX
from grandlivre.operators.profiles import CURRENT, LEGACY, Profile
from grandlivre.plans.audit.differences import compare_deliveries, read_delivery
from grandlivre.plans.audit.job import AuditOutputs, run_audit_job, run_legacy_job
from grandlivre.plans.audit.remap import CorrectableAuditTable
from grandlivre.plans.intake.deliveries import merge_delivery, open_combined_ledger
from grandlivre.rulebook import RuleBook
from grandlivre.session import build_session
from grandlivre.sinks.publishing import current_path, publish_table
from grandlivre.sources.books import Books
from grandlivre.streaming.catalog import STREAMS
from grandlivre.streaming.jobs import read_file_stream

INPUT_OPTIONS = {
    "--posted": schemas.POSTED,
    "--parked": schemas.PARKED,
    "--opening-balances": schemas.OPENING_BALANCES,
    "--account-map": schemas.ACCOUNT_MAP,
    "--header-map": schemas.HEADER_MAP,
    "--code-map": schemas.CODE_MAP,
    "--vendor-map": schemas.VENDOR_MAP,
    "--rules": schemas.LABEL_RULES,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A refused input ends the program with its reason and status 2."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("grandlivre").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, AnalysisException) as refusal:
        parser.error(str(refusal))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grandlivre", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=run)
        return added

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--data", metavar="FOLDER", help="holds the inputs not named one by one"
    )
    for option, table in INPUT_OPTIONS.items():
        inputs.add_argument(
            option,
            dest=table.name,
            metavar="PATH",
            help=f"default: FOLDER/{table.name}.parquet",
        )
    inputs.add_argument("--table", required=True, help="folder of the table to write")
    inputs.add_argument(
        "--partitions", type=int, help="of each shuffle; 1 gives single files"
    )
    inputs.add_argument(
        "--no-line-breaks", action="store_true", help="in cells; splits big files"
    )

    either_profile = argparse.ArgumentParser(add_help=False, parents=[inputs])
    either_profile.add_argument(
        "--builtin-vocabulary", action="store_true", help="needs no rules"
    )

    audit = command(_audit, either_profile)
    audit.add_argument("year", help="financial year, four digits")
    audit.add_argument("--text", help="output folder of the pipe-separated copy")
    audit.add_argument(
        "--carry-forward", help="output folder of the carry-forward file"
    )
    audit.add_argument(
        "--fiscal-window", action="store_true", help="drop lines outside the year"
    )
    audit.add_argument(
        "--include-opening", action="store_true", help="put opening entries first"
    )
    audit.add_argument(
        "--opening-date", type=date.fromisoformat, default=OpeningEntry.date
    )
    audit.add_argument("--opening-number", default=OpeningEntry.number)
    audit.add_argument("--opening-journal", default=OpeningEntry.journal_name)
    audit.add_argument(
        "--unmapped-prefix", default=UNMAPPED_PREFIX, help="marks unmapped accounts"
    )

    command(_legacy, either_profile)
    command(_remap, inputs)
    command(_merge, inputs).add_argument(
        "number", type=int, help="number of the delivery"
    )

    stream = command(_stream, inputs)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="holds a folder of arrivals per table"
    )
    stream.add_argument("--interval", help="keep running, such as every '1 minute'")

    diff = command(_diff)
    diff.add_argument("earlier", help="folder of the text files that were delivered")
    diff.add_argument("later", help="folder of the corrected text files")
    diff.add_argument(
        "--output", help="output folder of the result; default: show its top"
    )

    report = command(_report)
    report.add_argument(
        "name", choices=discover_reports(), metavar="NAME", help="see the list command"
    )
    report.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    report.add_argument(
        "--output", help="output folder of the result; default: show its top"
    )
    report.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    command(_list)
    return parser


def _audit(options: argparse.Namespace) -> None:
    """Write the audit file of a financial year."""
    outputs = AuditOutputs(options.table, options.text, options.carry_forward)
    run_audit_job(
        _load_books(options),
        options.year,
        outputs,
        rules=_rules(options, CURRENT),
        apply_fiscal_window=options.fiscal_window,
        include_carryforward=options.include_opening,
        opening_entry=OpeningEntry(
            date=options.opening_date.isoformat(),
            number=options.opening_number,
            journal_name=options.opening_journal,
        ),
        unmapped_prefix=options.unmapped_prefix,
    )
    _print_locations(outputs.table, outputs.text, outputs.carry_forward)


def _legacy(options: argparse.Namespace) -> None:
    """Write the audit file in the legacy profile."""
    run_legacy_job(_load_books(options), options.table, rules=_rules(options, LEGACY))
    _print_locations(options.table)


def _remap(options: argparse.Namespace) -> None:
    """Build a correctable audit table, or correct it after the account or vendor map changed."""
    books = _load_books(options)
    table = CorrectableAuditTable(books.spark, options.table)
    if table.entries.exists():
        print(
            "Corrected"
            if table.remap(books.maps, books.rules())
            else "Nothing to correct"
        )
    else:
        table.build(books.lines, books.maps, books.rules())
        print("Built")


def _merge(options: argparse.Namespace) -> None:
    """Merge a delivery of posted and parked lines into a stored ledger."""
    books = _load_books(options)
    ledger = open_combined_ledger(books.spark, options.table)
    merged = merge_delivery(ledger, options.number, books.posted, books.parked)
    print("Merged" if merged else "Merged before")


def _stream(options: argparse.Namespace) -> None:
    """Update a table from the Parquet files that have arrived since the last run."""
    books = _load_books(options)

    def arrivals(table: schemas.Table) -> DataFrame:
        return read_file_stream(books.spark, f"{options.inbox}/{table.name}", table)

    job = STREAMS[options.name](arrivals, books, options.table)
    if options.interval is None:
        job.drain()
        job.read().show(truncate=40)
    else:
        job.start(options.interval)
        books.spark.streams.awaitAnyTermination()


def _report(options: argparse.Namespace) -> None:
    """Run a job or report by name."""
    report = discover_reports()[options.name]
    defaults = _get_parameter_defaults(report)
    chosen = {}
    for name, _, value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise ValueError(
                f"{options.name} has no parameter {name!r}, only {list(defaults)}"
            )
        chosen[name] = value if defaults[name] is None else type(defaults[name])(value)
    _show_or_publish(report(build_session(), options.data, **chosen), options.output)


def _diff(options: argparse.Namespace) -> None:
    """List the entries that differ between two delivered audit files."""
    spark = build_session()
    deliveries = [
        read_delivery(spark, files) for files in (options.earlier, options.later)
    ]
    _show_or_publish(compare_deliveries(*deliveries), options.output)


def _list(_: argparse.Namespace) -> None:
    """List the jobs and reports with their parameters."""
    for name, report in discover_reports().items():
        parameters = "".join(
            f" [{key}={value}]"
            for key, value in _get_parameter_defaults(report).items()
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(report).splitlines()[0]}")


def _get_parameter_defaults(report: Callable) -> dict[str, object]:
    parameters = inspect.signature(report).parameters.values()
    return {
        each.name: each.default for each in parameters if each.default is not each.empty
    }


def _load_books(options: argparse.Namespace) -> Books:
    given = {
        table.name: getattr(options, table.name) for table in INPUT_OPTIONS.values()
    }
    spark = build_session()
    if options.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", options.partitions)
    locations = {name: path for name, path in given.items() if path}
    return Books(
        spark, options.data, line_breaks=not options.no_line_breaks, **locations
    )


def _rules(options: argparse.Namespace, profile: Profile) -> RuleBook | None:
    return RuleBook.builtin(profile.name) if options.builtin_vocabulary else None


def _show_or_publish(result: DataFrame, folder: str | None) -> None:
    if folder is None:
        result.show(truncate=40)
    else:
        publish_table(result, folder)
        _print_locations(folder)


def _print_locations(*folders: str | None) -> None:
    for folder in filter(None, folders):
        print(current_path(folder))
