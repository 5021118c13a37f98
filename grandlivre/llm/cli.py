"""Run one corpus operator over a folder of Parquet tables and publish its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from grandlivre.llm import reports
from grandlivre.session import build_session
from grandlivre.sinks.publishing import current_path, publish_table

_REPORTS = (
    reports.sentencepiece_ids,
    reports.near_duplicate_documents,
    reports.toxicity_scores,
    reports.repeated_passage_cuts,
    reports.packed_pieces,
    reports.near_duplicate_embeddings,
    reports.quality_verdicts,
    reports.personal_data_findings,
    reports.secret_findings,
    reports.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as Parquet and print its output path."""
    parser = argparse.ArgumentParser(
        prog="python -m grandlivre.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        summary = report.__doc__
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=summary
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="output folder of the result"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    publish_table(options.report(build_session(), options.data), options.output)
    print(current_path(options.output))
