"""Tests for physical plan properties that affect job scalability."""

import re
from types import SimpleNamespace

import pytest

from grandlivre.operators import joins
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.profiles import CURRENT
from grandlivre.plans.audit.stages import fiscal_window
from grandlivre.plans.balances.accounts import trial_balance
from grandlivre.plans.controls.sampling import largest_entries
from grandlivre.plans.learning import anomalies
from grandlivre.plans.wording.translation import untranslated_phrases
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize_as_table, shared_folder
from tests.helpers import get_final_plan, line, collect_row_counts

JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def audit_entries(spark, sample_dir):
    books = Books(spark, sample_dir)
    return CURRENT.sorted_entries(books.lines, books.maps, books.rules())


def test_audit_entries_are_sorted_once_then_translated_once(audit_entries):
    plan = get_final_plan(audit_entries)
    assert (
        plan.count("shufflepartitionidpassthrough")
        == plan.count("ArrowEvalPython")
        == 1
    )
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition(
        "shufflepartitionidpassthrough"
    )
    assert "ArrowEvalPython" in post_shuffle_plan
    assert not re.search(r"Sort \[[^\]]*\btext#", pre_shuffle_plan)
    assert "assignment" not in pre_shuffle_plan


def test_anomaly_ranking_joins_do_not_shuffle_by_journal(
    spark, sample_dir, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []

    def capture_plan(scored_df, *_, place):
        plans.append(get_final_plan(scored_df))
        return scored_df.withColumn("place", place)

    monkeypatch.setattr(anomalies, "running_sums", capture_plan)
    anomalies.unusual_documents(spark, sample_dir)
    assert "hashpartitioning" not in plans[0]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_rarest_features_are_selected_without_sort_aggregate(
    books_of, monkeypatch, broadcast_bytes
):
    plans = []

    def capture_plan(df):
        plans.append(get_final_plan(df))
        return materialize_as_table(df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for name in ("materialize", "materialize_as_table"):
        monkeypatch.setattr(anomalies, name, capture_plan, raising=False)
    anomalous_lines = [
        line(99, text=text) for text in ("zèbre Loyer", "cadeau", "Zèbre", None)
    ]
    books = books_of(gl_posted=[*map(line, range(20)), *anomalous_lines])
    ranked_df = anomalies.rank_anomalous_documents(books.lines, books.accounts)
    assert collect_row_counts(ranked_df, "reason", "detail") == {
        ("wording", "CADEAU"): 1,
        (None, None): 20,
    }
    assert not any(re.search(r"SortAggregate\(key=\[doc_", plan) for plan in plans)


def test_generated_methods_stay_below_jit_compile_limit(audit_entries, capsys):
    audit_entries.collect()
    audit_entries.explain("codegen")
    codegen_output = capsys.readouterr().out
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", codegen_output)
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < JVM_COMPILE_LIMIT


def test_fiscal_window_filter_is_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(posting_date,2018-10-01)" in get_final_plan(
        fiscal_window(spark, sample_dir)
    )


def test_date_filter_on_output_entries_is_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    books = Books(spark, sample_dir)
    entries_df = CURRENT.entries(
        ensure_parallelism(books.lines, books.posted), books.maps, books.rules()
    )
    plan = get_final_plan(entries_df.filter("EcritureDate < DATE '2018-01-01'"))
    assert "LessThan(posting_date,2018-01-01)" in plan


def test_trial_balance_prunes_text_columns(spark, sample_dir):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_final_plan(trial_balance(spark, sample_dir))
    )
    assert read_schemas and not any(
        "text" in schema or "reference" in schema for schema in read_schemas
    )


def test_largest_entries_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(largest_entries(spark, sample_dir)),
    )


def test_rules_run_on_distinct_texts(spark, sample_dir):
    plan = get_final_plan(untranslated_phrases(spark, sample_dir))
    assert plan.rindex("ArrowEvalPython") < plan.rindex("HashAggregate")


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_size_estimate_stays_bounded_across_iterations(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = materialize_as_table(df.join(df, "id"))
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10_000


def test_cluster_without_checkpoint_dir_is_rejected():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
