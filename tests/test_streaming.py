"""The streaming jobs between batches, after failures, and with lines in any order."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feeproof import PriceList
from feeproof.plans import streams_sql
from feeproof.schemas import CHARGES, TARIFF_RULES
from feeproof.streaming.control import (
    RESERVE_FACTOR,
    LiveControl,
    LiveDailySummary,
    LiveTopCases,
)
from feeproof.streaming.ingest import ChargesUpsert, PricedOperations
from feeproof.streaming.job import StreamSettings
from feeproof.streaming.monitors import FeedHealth, OverdueCharges, ZeroFeeBursts
from feeproof.streaming.tables import BatchTable
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    FEED_START,
    arrow,
    charge,
    create_df,
    make_feed_line,
    operation,
    rule,
    collect_sorted_tuples,
)
from tests.sessions import configured

FILE_COUNTER = count()


@pytest.fixture
def settings(spark, tmp_path):
    """Frequent compaction, and a time zone far from UTC on which no result may depend."""
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield StreamSettings(
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            compact_every=2,
            state_partitions=2,
        )


@pytest.fixture
def rules(spark):
    return create_df(spark, TARIFF_RULES, rule())


def write_feed_files(job, *tables):
    """Put one file into the folder of each of the job's feeds."""
    for feed, table in zip(job.feeds, tables, strict=True):
        folder = Path(job.settings.input_dir, feed.name)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{next(FILE_COUNTER)}.parquet")


def run_micro_batch(job, *lines):
    write_feed_files(job, *map(arrow, job.feeds, lines))
    job.catch_up()
    return job.result()


@pytest.mark.parametrize(
    ("job_class", "needs", "sql"),
    [
        (PricedOperations, ["prices"], streams_sql.STREAM_PRICED_OPERATIONS),
        (ChargesUpsert, ["charges"], streams_sql.STREAM_CHARGES_UPSERT),
        (LiveDailySummary, ["prices"], streams_sql.STREAM_DAILY_SUMMARY),
        (LiveTopCases, ["prices"], streams_sql.STREAM_TOP_CASES),
        (OverdueCharges, ["charges"], streams_sql.STREAM_OVERDUE_CHARGES),
        (FeedHealth, [], streams_sql.STREAM_FEED_HEALTH),
        (ZeroFeeBursts, ["rules"], streams_sql.STREAM_ZERO_FEE_BURSTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_failure_after_writing_loses_and_doubles_nothing(
    spark, awkward, settings, job_class, needs, sql
):
    class Failing(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1:
                raise OSError("made-up failure")

    one_file_per_batch = replace(settings, max_bytes_per_batch=1)
    arguments = spark, one_file_per_batch, *(getattr(awkward, name) for name in needs)
    failing = Failing(*arguments)
    feeds = [awkward.read(feed).toArrow() for feed in job_class.feeds]
    for third in range(3):
        write_feed_files(failing, *(lines[third::3] for lines in feeds))

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        failing.catch_up()
    resumed = job_class(*arguments)
    resumed.catch_up()
    assert_tables_equal(resumed.result(), run_sql(sql, awkward.folder))


def test_a_correction_moves_an_operation_to_another_day(spark, settings, rules):
    job = LiveDailySummary(spark, settings, PriceList(rules))
    columns = ("operation_date", "total_potential_loss")
    assert job.result().isEmpty()
    assert run_micro_batch(job, [], [make_feed_line(1, charge(fee="30"))]).isEmpty()
    assert collect_sorted_tuples(
        run_micro_batch(job, [make_feed_line(5, operation())], []), *columns
    ) == [(date(2025, 2, 1), 70)]
    moved = make_feed_line(6, operation(operation_date="2025-03-03"))
    outdated = make_feed_line(7, operation(amount="1"), hours=0)
    assert collect_sorted_tuples(
        run_micro_batch(job, [moved, outdated], [make_feed_line(2, charge())]), *columns
    ) == [(date(2025, 3, 3), 0)]


def test_the_queue_refills_from_beyond_its_reserve(spark, settings, rules):
    job = LiveTopCases(spark, settings, PriceList(rules), n=1)
    size = RESERVE_FACTOR + 5
    uncharged = [
        make_feed_line(n, operation(f"op{n}", amount=f"{100 * n}"))
        for n in range(1, size + 1)
    ]
    assert collect_sorted_tuples(
        run_micro_batch(job, uncharged, []), "operation_id"
    ) == [(f"op{size}",)]

    settled = [make_feed_line(n, charge(f"op{n}", f"{n}")) for n in range(4, size + 1)]
    small_newcomer = make_feed_line(99, operation("newcomer", amount="250"))
    assert collect_sorted_tuples(
        run_micro_batch(job, [small_newcomer], settled), "operation_id", "position"
    ) == [("op3", 1)]


@pytest.mark.parametrize(
    ("job_class", "column", "expected"),
    [
        (LiveControl, "fee_diff", [(-1,), (-20,)]),
        (LiveDailySummary, "total_potential_loss", [(21,)]),
        (LiveTopCases, "priority_amount", [(1,), (20,)]),
    ],
)
def test_an_outsized_line_does_not_stop_the_stream_before_its_correction(
    spark, settings, job_class, column, expected
):
    job = job_class(
        spark, settings, PriceList(create_df(spark, TARIFF_RULES, rule(rate="2")))
    )
    huge = "9999999999999999.99"
    operations = [
        make_feed_line(1, operation("a", amount="1")),
        make_feed_line(2, operation("b", amount=huge)),
    ]
    assert len(
        collect_sorted_tuples(
            run_micro_batch(
                job, operations, [make_feed_line(1, charge("a", f"-{huge}"))]
            )
        )
    ) == len(expected)
    assert (
        collect_sorted_tuples(
            run_micro_batch(
                job,
                [make_feed_line(3, operation("b", amount="10"))],
                [make_feed_line(2, charge("a", "1"))],
            ),
            column,
        )
        == expected
    )


def test_a_batch_writes_only_what_it_changes(spark, settings, rules):
    def lines(feed, numbers):
        rows = {
            "operation_feed": lambda n: operation(
                str(n), operation_date=f"2025-02-{n:02}"
            )
        }
        return [
            make_feed_line(
                n,
                rows.get(feed.name, lambda n: charge(f"other{n}", "0"))(n),
                hours=99 * n,
            )
            for n in numbers
        ]

    jobs = [
        (LiveDailySummary, PriceList(rules)),
        (OverdueCharges, create_df(spark, CHARGES)),
        (ZeroFeeBursts, rules),
    ]
    for job_class, argument in jobs:
        folder = Path(settings.output_dir, job_class.__name__)
        job = job_class(
            spark,
            StreamSettings(f"{folder}/in", f"{folder}/out", state_partitions=2),
            argument,
        )
        for numbers in (range(1, 20), [20]):
            run_micro_batch(job, *(lines(feed, numbers) for feed in job.feeds))
        assert (
            0
            < sum(
                pq.read_metadata(path).num_rows
                for path in folder.glob("out/**/batch-*1/*.parquet")
            )
            <= 2
        )


def test_alerts_follow_the_clock_and_can_be_withdrawn(spark, settings):
    job = OverdueCharges(spark, settings, create_df(spark, CHARGES, charge("stored")))
    columns = ("operation_id", "state")
    posted = [
        make_feed_line(n, operation(name), hours=0)
        for n, name in enumerate(["stored", "punctual", "slow", "forgotten"])
    ]
    assert run_micro_batch(
        job,
        posted,
        [
            make_feed_line(1, charge("punctual"), hours=48),
            make_feed_line(2, charge(""), hours=99),
        ],
    ).isEmpty()
    overdue = run_micro_batch(job, [], [make_feed_line(3, charge("slow"), hours=49)])
    assert collect_sorted_tuples(overdue, *columns) == [
        ("forgotten", "missing"),
        ("slow", "late"),
    ]
    assert collect_sorted_tuples(
        run_micro_batch(job, [], [make_feed_line(4, charge("slow"), hours=2)]), *columns
    ) == [("forgotten", "missing")]


def test_a_late_line_joins_two_bursts(spark, settings, rules):
    job = ZeroFeeBursts(spark, settings, rules)
    zero = charge(fee="0.004")
    assert collect_sorted_tuples(
        run_micro_batch(
            job, [make_feed_line(1, zero, hours=1), make_feed_line(2, zero, hours=25)]
        ),
        "lines",
    ) == [(1,), (1,)]
    joined = run_micro_batch(
        job, [make_feed_line(3, zero, hours=13), make_feed_line(2, zero, hours=25)]
    )
    assert collect_sorted_tuples(joined, "last_at", "lines") == [
        (FEED_START + timedelta(hours=25), 3)
    ]


def test_state_is_split_as_asked_and_the_session_is_left_as_it_was(spark, settings):
    before = spark.conf.getAll
    run_micro_batch(FeedHealth(spark, settings), [make_feed_line(1, operation())])
    assert spark.conf.getAll == before
    assert (
        len(list(Path(settings.output_dir).glob("checkpoint/state/0/[0-9]*")))
        == settings.state_partitions
    )


def test_readers_do_not_see_an_unfinished_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    table.write(spark.range(2), 0)
    (tmp_path / "batch-0000000001").mkdir()
    assert table.batch_ids() == [0] and table.read_last().count() == 2
