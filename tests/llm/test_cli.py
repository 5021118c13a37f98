"""End-to-end tests for the corpus CLI. The password is a dummy value."""

import pytest

from grandlivre.llm.cli import main
from tests.helpers import collect_row_counts
from tests.llm.corpus import documents


def test_writes_report_to_printed_path(spark, tmp_path, capsys):
    docs_df = documents(spark, [(1, "Use password=made-up-value"), (2, None)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    main(["secret_findings", "--data", str(tmp_path), "--output", f"{tmp_path}/found"])
    findings_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_row_counts(findings_df, "doc_id", "spans") == {
        (1, "assign:4:26"): 1,
        (2, ""): 1,
    }


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["word_counts", "--data", "in", "--output", "out"])
    assert "url_verdicts" in capsys.readouterr().err
