"""Round-trip tests for CSV, catalog and database I/O. Malformed files and passwords are synthetic."""

from types import SimpleNamespace

import pytest

from feeproof.operators.quality import infer_column_types
from feeproof.plans.loading import table_statistics
from feeproof.schemas import (
    CHARGE_FEED,
    CHARGES,
    OPERATIONS,
    RAW_TABLES,
    TARIFF_RULES,
    TEXT,
)
from feeproof.sources import catalog, scratch
from feeproof.sources.csv_files import read_inferred, read_text, read_typed, write_csv
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    charge,
    create_df,
    make_feed_line,
    operation,
    collect_records,
    rule,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a\\",
    "x\ny",
    "x\r\ny",
    "\r",
    "\n",
    "\t",
]
EDGE_CASE_TEXTS += [
    "NA",
    "null",
    "\\N",
    "#x",
    "a\0b",
    "\ufeffx",
    "😀",
    "\u2028",
    "x" * 100_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = create_df(
        spark,
        CHARGES,
        *(
            charge(text, n, calculation_version=text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_tables_equal(read_typed(spark, str(tmp_path / "rows"), CHARGES.schema), df)


def test_write_csv_preserves_microseconds_and_decimal_scale(spark, tmp_path):
    feed_df = create_df(spark, CHARGE_FEED, make_feed_line(1, charge(), hours=1e-9))
    write_csv(feed_df, str(tmp_path / "lines"))
    assert_tables_equal(
        read_typed(spark, str(tmp_path / "lines"), CHARGE_FEED.schema), feed_df
    )

    write_csv(create_df(spark, TARIFF_RULES, rule(rate="0")), str(tmp_path / "rules"))
    assert collect_sorted_tuples(
        read_text(spark, str(tmp_path / "rules")), "rate", "min_fee"
    ) == [("0.00000000", "0.00")]


def test_schema_inference_preserves_rows_and_column_names(spark, tmp_path):
    (tmp_path / "small.csv").write_text("a,b\r\n1,x\r\n2,y\r\n")
    assert collect_records(read_inferred(spark, str(tmp_path / "small.csv"))) == [
        {"a": 1, "b": "x"},
        {"a": 2, "b": "y"},
    ]


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_text(spark, str(tmp_path / "absent.csv"))


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "whole": (["-1", "", "9" * 40], "integer"),
        "unit.price": (["1", "2.50", "-.5"], "number"),
        "code": (["12E3", "7", ""], "text"),
        "padded": ([" 7 ", "7", ""], "text"),
        "day": (["2024-02-29", "", ""], "date"),
        "no day": (["2024-02-29", "2025-02-29", ""], "text"),
        "mixed": (["2024-02-29", "7", ""], "text"),
        "nan": (["1.5", "NaN", ""], "text"),
        "empty": (["", "", ""], "text"),
    }
    csv_rows = [columns, *zip(*(values for values, _ in columns.values()))]
    (tmp_path / "kinds.csv").write_text("\n".join(map(",".join, csv_rows)))
    actual = collect_sorted_tuples(
        infer_column_types(read_text(spark, str(tmp_path / "kinds.csv")))
    )
    expected = [
        (name, n, dtype, sum(map(bool, values)))
        for n, (name, (values, dtype)) in enumerate(columns.items(), 1)
    ]
    assert actual == sorted(expected)


def test_replace_table_rejects_schema_mismatch(spark, raw):
    catalog.replace_table(spark.range(3), f"{raw}.taken")
    with pytest.raises(ValueError, match="other columns"):
        catalog.replace_table(create_df(spark, CHARGES), f"{raw}.taken")
    assert spark.table(f"{raw}.taken").count() == 3


def test_stored_statistics_match_data(spark, awkward):
    statistics = collect_records(table_statistics(spark, awkward.folder))
    stats_by_column = {
        (row.pop("table_name"), row.pop("column_name")): row for row in statistics
    }
    for table in RAW_TABLES:
        for field in table.schema:
            min_max_expr = "NULL" if field.dataType == TEXT else field.name
            exact_stats_sql = f"""SELECT count(*) AS row_count, count(*) - count({field.name}) AS null_count,
                               count(DISTINCT {field.name}) AS distinct_estimate,
                               min({min_max_expr})::VARCHAR AS min_value, max({min_max_expr})::VARCHAR AS max_value
                        FROM {table.name}"""
            (expected,) = run_sql(exact_stats_sql, awkward.folder).to_pylist()
            expected["distinct_estimate"] = pytest.approx(
                expected["distinct_estimate"], rel=0.2, abs=2
            )
            assert stats_by_column.pop((table.name, field.name)) == expected
    assert not stats_by_column


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
    mock_spark = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert scratch.new_scratch_path(mock_spark, "trial").startswith(
        "hdfs:///shared/feeproof/trial-"
    )
