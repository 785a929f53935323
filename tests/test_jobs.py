"""Test batch job input validation, reruns, restarts and report ordering. Malformed records are synthetic."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from feeproof import cli, reconcile
from feeproof.jobs import full_run
from feeproof.schemas import CHARGES, CONTROL, OPERATIONS, RAW_TABLES, TARIFF_RULES
from feeproof.sources.csv_files import CsvStyle
from feeproof.sources.scratch import spool
from tests.rows import charge, operation, rule, collect_sorted_tuples
from tests.sessions import configured

ROWS = {
    OPERATIONS: [operation("a"), operation("b")],
    TARIFF_RULES: [rule()],
    CHARGES: [charge("a"), charge("b", "60")],
}


def write_csv(path, columns, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)


def write_inputs(folder, **overrides):
    folder.mkdir(exist_ok=True)
    for table in RAW_TABLES:
        write_csv(
            folder / f"{table.name}.csv",
            table.columns,
            overrides.get(table.name, ROWS.get(table, [])),
        )
    return str(folder)


def read_report_rows(output_dir, name):
    """Read a report's CSV part files without Spark, as a downstream consumer would."""
    rows = []
    for part in sorted(Path(output_dir, f"{name}.csv").glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_run_resumes_from_failed_stage(spark, raw, mart, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("made-up failure")

    locations = write_inputs(tmp_path / "in"), str(tmp_path / "out"), raw, mart
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(full_run, "store_summaries", fail)
        full_run.run_all(spark, "monday", *locations)

    with pytest.raises(ValueError, match="other arguments"):
        full_run.run_all(spark, "monday", *locations, tolerance=Decimal(50))
    assert full_run.run_all(spark, "monday", *locations) == ["summaries", "reports"]
    assert [
        row["potential_loss"]
        for row in read_report_rows(tmp_path / "out", CONTROL.name)
    ] == ["40.00", "0.00"]
    assert full_run.run_all(spark, "monday", *locations) == []

    write_inputs(
        tmp_path / "in", operations=[operation("b", operation_date="2025-03-01")]
    )
    assert full_run.run_all(
        spark, "tuesday", *locations, stop_after="summaries"
    ) == list(full_run.STAGES[:3])
    assert collect_sorted_tuples(
        spark.table(f"{mart}.{CONTROL.name}"), "operation_id"
    ) == [("b",)]
    assert collect_sorted_tuples(
        spark.table(f"{mart}.fee_deviation_by_channel"), "operations"
    ) == [(1,)]


def test_cli_reports_invalid_inputs(spark, tmp_path, capsys):
    command = [
        "reconcile",
        "--input-dir",
        str(tmp_path),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    assert cli.main(command) == 1 and "operations.csv" in capsys.readouterr().err
    write_inputs(tmp_path, actual_charges=[charge("a"), charge("a")])
    assert cli.main(command) == 1 and "repeated operation_id" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_non_iso_dates_count_as_unparseable_unless_format_is_specified(
    spark, tmp_path, capsys
):
    mixed_date_rows = [
        operation("a", operation_date=" 01.02.2025"),
        operation("b"),
        operation("c", operation_date="30.02.2025"),
    ]
    input_dir = write_inputs(tmp_path / "in", operations=mixed_date_rows)
    command = ["reconcile", "--input-dir", input_dir, "--output-dir", str(tmp_path)]
    for options, unparseable_count in (([], 2), (["--date-format", "dd.MM.yyyy"], 1)):
        assert cli.main([*command, *options]) == 0
        assert (
            f"operations.operation_date, taken as missing: {unparseable_count}"
            in capsys.readouterr().err
        )
    dates_by_id = {
        row["operation_id"]: row["operation_date"]
        for row in read_report_rows(tmp_path, CONTROL.name)
    }
    assert dates_by_id == {"a": "2025-02-01", "b": "2025-02-01", "c": ""}


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    write_inputs(
        tmp_path, operations=[operation(f'"{index}", é') for index in range(500)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        multiline_df, single_line_df = (
            CsvStyle(single_line=single_line).read(
                spark, str(tmp_path / "operations.csv"), OPERATIONS
            )
            for single_line in (False, True)
        )
        assert single_line_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert collect_sorted_tuples(single_line_df) == collect_sorted_tuples(
            multiline_df
        )
