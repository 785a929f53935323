"""Replay stored feeds through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feeproof.jobs.concurrency import run_concurrently
from feeproof.schemas import Feed
from feeproof.streaming.job import StreamJob


def replay(
    job: StreamJob, lines_by_feed: Mapping[Feed, DataFrame], num_chunks: int = 3
) -> DataFrame:
    """Replay all lines in arrival order, split into `num_chunks` chunks, and return the job's final result.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    id_ranges = [
        lines_by_feed[feed].selectExpr("min(line_id)", "max(line_id)").first()
        for feed in job.feeds
    ]

    def write_chunk(feed: Feed, min_id: int, max_id: int, chunk_index: int) -> None:
        start, end = (
            min_id + (max_id - min_id + 1) * i // num_chunks
            for i in (chunk_index, chunk_index + 1)
        )
        chunk_df = lines_by_feed[feed].filter(col("line_id").between(start, end - 1))
        chunk_df.write.parquet(f"{job.settings.input_dir}/{feed.name}", mode="append")

    for chunk_index in range(num_chunks):
        run_concurrently(
            job.spark,
            (
                partial(write_chunk, feed, min_id or 0, max_id or 0, chunk_index)
                for feed, (min_id, max_id) in zip(job.feeds, id_ranges)
            ),
        )
        job.catch_up()
    return job.result()
