"""Tests for sketch error bounds and monetary unit sampling."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from grandlivre.plans.controls.sampling import (
    QUANTILES,
    sample_monetary_units,
    estimate_quantiles,
)
from grandlivre.plans.wording.variety import estimate_distinct_labels
from tests.helpers import make_df, line


def test_quantiles_are_input_amounts_within_rank_tolerance(spark):
    rng = random.Random(4)
    amounts = {
        1: [Decimal(rng.randrange(-(10**8), 10**8)) / 100 for _ in range(20_000)],
        2: [
            Decimal("9999999999999999.99"),
            Decimal("-1234567890123456.78"),
            Decimal("0.07"),
        ],
        3: [Decimal(0)],
        None: [Decimal("-0.10"), Decimal("9999999999999.99")],
    }
    rows = [(account, amount) for account, group in amounts.items() for amount in group]
    quantiles_df = estimate_quantiles(
        make_df(spark, rows, "gl_account long, amount decimal(18,2)")
    )
    results = {row.gl_account: row for row in quantiles_df.collect()}
    assert results.keys() == amounts.keys()
    for account, row in results.items():
        abs_amounts = sorted(map(abs, amounts[account]))
        assert (row.lines, row.largest) == (len(abs_amounts), abs_amounts[-1])
        for name, quantile in QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(abs_amounts)))
            assert (
                row[name]
                in abs_amounts[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(abs_amounts))
                ]
            )


def test_distinct_labels_are_estimated_per_month_and_cumulatively(spark):
    rng = random.Random(5)
    lines = [
        line(
            posting_date=date(2019, rng.choice([2, 3, 7]), 9),
            text=str(rng.randrange(30_000)),
        )
        for _ in range(40_000)
    ]
    lines += [
        line(posting_date=date(2018, 12, 1), text=text)
        for text in ("", "", " ", "a", "A")
    ]
    labels_by_month = defaultdict(list)
    for row in lines:
        labels_by_month[f"{row['posting_date']:%Y-%m}"].append(row["text"])
    ignored_lines = [line(posting_date=None), line(text=None)]

    estimates = sorted(
        estimate_distinct_labels(make_df(spark, lines + ignored_lines)).collect()
    )
    assert [row[:2] for row in estimates] == [
        ("EcritureLib", month) for month in sorted(labels_by_month)
    ]
    seen = set()
    for row in estimates:
        seen.update(labels_by_month[row.month])
        assert row.lines == len(labels_by_month[row.month])
        assert row.month_labels == pytest.approx(
            len(set(labels_by_month[row.month])), rel=0.03
        )
        assert row.labels_so_far == pytest.approx(len(seen), rel=0.03)


def test_sampling_point_on_boundary_selects_preceding_document(spark):
    lines_df = make_df(
        spark, [line(1, "5.00"), line(2, "9.99"), line(3, "20.01"), line(4, "-99.00")]
    )
    sample_df = sample_monetary_units(lines_df, interval=Decimal(10), start=Decimal(5))
    assert {row.doc_number: row.hits for row in sample_df.collect()} == {1: 1, 3: 3}
