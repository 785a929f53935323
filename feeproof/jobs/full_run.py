"""End-to-end pipeline from CSV files through the raw tables and the mart to the reports, resumable after any stage."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from feeproof.functions.classification import ONE_CENT
from feeproof.functions.pricing import STANDARD, Convention
from feeproof.jobs.load import load_raw_tables
from feeproof.jobs.mart import current_figures, store_control_table, store_summaries
from feeproof.jobs.reports import reports_from_table
from feeproof.operators.summaries import DEFAULT_TOP_N
from feeproof.schemas import CONTROL
from feeproof.sources import catalog
from feeproof.sources.csv_files import STRICT_STYLE, CsvStyle

STAGES = ("load", "control_table", "summaries", "reports")
PROGRESS = "run_progress"


def run_all(
    spark: SparkSession,
    run_id: str,
    input_dir: str,
    output_dir: str,
    raw: str = catalog.RAW,
    mart: str = catalog.MART,
    top_n: int = DEFAULT_TOP_N,
    tolerance: Decimal = ONE_CENT,
    convention: Convention = STANDARD,
    stop_after: str = STAGES[-1],
    style: CsvStyle = STRICT_STYLE,
    plain_files: bool = False,
) -> list[str]:
    """Run the unfinished stages of `run_id` up to and including `stop_after`, and return their names.

    Each stage fully overwrites its outputs, so an interrupted stage is simply rerun. Only the latest run can be
    resumed: any other id restarts from the load, because the tables no longer hold that run's data. Resuming with
    different arguments raises ValueError, since the finished stages would not reflect them.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}")
    actions = {
        "load": lambda: load_raw_tables(spark, input_dir, raw, mart, style),
        "control_table": lambda: store_control_table(
            spark, raw, mart, tolerance, convention
        ),
        "summaries": lambda: store_summaries(spark, mart, top_n),
        "reports": lambda: reports_from_table(
            spark,
            output_dir,
            f"{mart}.{CONTROL.name}",
            top_n,
            plain_files,
            current_figures(spark, mart, top_n),
        ),
    }

    catalog.create_namespace(spark, raw)
    progress = f"{raw}.{PROGRESS}"
    last_run = (
        spark.table(progress).first() if spark.catalog.tableExists(progress) else None
    )
    finished_stages = (
        last_run.finished_stages if last_run and last_run.run_id == run_id else 0
    )
    arguments = repr(
        (
            str(input_dir),
            str(output_dir),
            mart,
            top_n,
            str(tolerance),
            convention,
            style,
            plain_files,
        )
    )
    if finished_stages and last_run.arguments != arguments:
        raise ValueError(
            f"Run {run_id!r} was started with other arguments, {last_run.arguments}; choose a new run id"
        )
    if last_run and last_run.run_id != run_id:
        _save_progress(spark, progress, run_id, arguments, 0)

    pending_stages = list(STAGES[finished_stages : STAGES.index(stop_after) + 1])
    for stage in pending_stages:
        actions[stage]()
        _save_progress(spark, progress, run_id, arguments, STAGES.index(stage) + 1)
    return pending_stages


def _save_progress(
    spark: SparkSession,
    progress: str,
    run_id: str,
    arguments: str,
    finished_stages: int,
) -> None:
    df = spark.sql(
        "SELECT ? AS run_id, ? AS arguments, ? AS finished_stages",
        [run_id, arguments, finished_stages],
    )
    catalog.replace_table(df, progress)
