"""End-to-end tests for the command-line interface."""

import pytest

from grandlivre.cli import main
from tests.helpers import read_in_file_order, line, write_books

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path):
    posted = [line(1, text="Hotel Tax", offset_acct=7), line(2, "-4.00")]
    return write_books(tmp_path, gl_posted=posted, opening_balances=[(600, 3)])


def test_audit_accepts_individual_inputs_and_prints_output_paths(
    data, tmp_path, capsys
):
    (tmp_path / "vendors.csv").write_text("No,Name\n7,Aube\n")
    main(
        ["audit", "2019", "--data", data, "--vendor-map", f"{data}/vendors.csv"]
        + [
            "--table",
            f"{data}/t",
            "--text",
            f"{data}/x",
            "--carry-forward",
            f"{data}/c",
        ]
        + ["--builtin-vocabulary", "--opening-date", "2018-10-01"]
    )
    table_path, _, carry_forward_path = capsys.readouterr().out.split()
    first_row = read_in_file_order(table_path)[0]
    assert (first_row["EcritureLib"], first_row["CompAuxNum"]) == (
        "TAXE HOTELIERE",
        "FAube",
    )
    assert [row["EcritureDate"] for row in read_in_file_order(carry_forward_path)] == [
        "20181001"
    ]


def test_legacy_writes_idevise_as_last_column(data, capsys):
    main(["legacy", "--data", data, "--table", f"{data}/t"])
    assert list(read_in_file_order(capsys.readouterr().out.strip())[0])[-1] == "Idevise"


def test_remap_builds_on_first_run_and_corrects_on_rerun(data, tmp_path, capsys):
    (tmp_path / "vendors.csv").write_text("No,Name\n7,Aube\n")
    command = ["remap", "--data", data, "--table", f"{data}/t"]
    main(command)
    main([*command, "--vendor-map", f"{data}/vendors.csv"])
    assert capsys.readouterr().out.splitlines() == ["Built", "Corrected"]


def test_merge_detects_already_merged_batch(data, capsys):
    for _ in range(2):
        main(["merge", "1", "--data", data, "--table", f"{data}/t"])
    assert capsys.readouterr().out.splitlines() == ["Merged", "Merged before"]


def test_stream_processes_available_files(spark, data, capsys):
    spark.read.parquet(f"{data}/gl_posted.parquet").write.parquet(
        f"{data}/in/gl_posted"
    )
    path_args = ["--data", data, "--inbox", f"{data}/in", "--table", f"{data}/t"]
    main(["stream", "unmapped_accounts", *path_args])
    assert "600|absent" in capsys.readouterr().out


def test_report_accepts_parameters(data, capsys):
    main(
        [
            "report",
            "largest_entries",
            "--data",
            data,
            "--set",
            "top=1",
            "--output",
            f"{data}/r",
        ]
    )
    assert [
        row["doc_number"] for row in read_in_file_order(capsys.readouterr().out.strip())
    ] == [1]


def test_list_describes_the_reports(capsys):
    main(["list"])
    assert (
        "largest_entries [top=10]\n    The largest entries" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (["audit", "19", "--table", "unused"], "four digits"),
        (
            ["audit", "2019", "--table", "unused", "--text", "unused/"],
            "folder of its own",
        ),
        (
            ["legacy", "--table", "unused", "--posted", "/no/such/export"],
            "does not exist",
        ),
        (["report", "trial_balance", "--set", "top=1"], "no parameter 'top'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(data, capsys, arguments, reason):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data", data])
    assert reason in capsys.readouterr().err
