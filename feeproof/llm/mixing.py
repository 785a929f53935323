"""Mixes data sources to target weights, capping the epochs per source to avoid excessive repetition in training.

Targets come from a weighted variant of the capped water-filling in Chung et al., "UniMax" (2023). For example, a source
with a target of 1.3 epochs contributes every document once, plus a seeded sample covering 30% of its words.

Sizes are word counts, and a null text has size 0. Null is a valid source, and there may be any number of sources.
Ids may be null or duplicated; rows with the same source, id and text are sampled together. Sampling depends only on
the seed and the data, not on row order or partitioning. Empty input yields no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from feeproof.llm.documents import (
    WORD_PATTERN,
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.ordering import add_running_columns
from feeproof.sources.scratch import Workspace, spool

SEED = 42


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources = docs.selectExpr("source IS NULL AS is_null", "source").distinct()
    ranked = add_running_columns(sources, sources.columns)
    pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_index).alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `budget` by `weight`, capped at `max_epochs` times each `source_size`.

    The excess from capped sources is redistributed by weight until no source exceeds its cap. If all weighted sources
    are capped, the targets sum to less than the budget. Each iteration scans `sources` and collects one row.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * budget_per_weight > cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * budget_per_weight, cap))
        budget_per_weight = max(
            budget_per_weight, (budget - (capped_total or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped


class Mixture:
    """A plan for resampling `docs` (`doc_id`, `source`, `text`) to `ratio` times their total word count.

    `weights` has `source` and `weight` columns. Multiple weights for a source are summed, and sources without a
    positive, finite weight are excluded. Each source's sampled word count is within half a document of its target.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        ratio: float,
        max_epochs: float,
        seed: int = SEED,
    ) -> None:
        if ratio < 0 or max_epochs <= 0:
            raise ValueError(
                "ratio must not be negative, and max_epochs must be positive"
            )
        self._docs = docs
        self._draw = xxhash64(lit(seed), col("doc_id").cast("long"), null_as_empty())
        word_count = regexp_count(null_as_empty(), lit(WORD_PATTERN)).cast("long")
        self._sized = spool(
            docs.select(
                "doc_id", "source", word_count.alias("size"), self._draw.alias("draw")
            ),
            "sizes",
        )

        valid_weights = weights.selectExpr("source", "double(weight)").filter(
            "weight > 0 AND weight < double('inf')"
        )
        source_sizes = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weighted = null_safe_join(
            source_sizes,
            valid_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
            ["source"],
            "left",
        )
        with Workspace("mixing") as workspace:
            sources = workspace.spool(weighted.fillna({"weight": 0.0}))
            budget = ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
            #: One row per source: `source_size`, `weight`, `target`, `whole_epochs` and `last_draw`.
            self.sources = spool(
                self._with_choice(water_fill(sources, budget, max_epochs)), "mixture"
            )

    def counts(self) -> DataFrame:
        """Return each document's `doc_id`, `source`, `size` and `copies`, plus its source's `source_size` and `target`."""
        with_plan = lookup(self._sized, self.sources, ["source"], spread_by="draw")
        return with_plan.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the resampled documents with all their columns, one row per copy."""
        hashed_docs = alias_passthrough_columns(
            self._docs, "doc_id", "source", "text"
        ).withColumn("draw", self._draw)
        with_plan = lookup(
            hashed_docs,
            self.sources,
            ["source"],
            spread_by="draw",
            keys_from=self._sized,
        )
        return restore_passthrough_columns(
            with_plan.withColumn("copy", explode(array_repeat(lit(0), _copies()))),
            self._docs,
        )

    def _with_choice(self, targets: DataFrame) -> DataFrame:
        """Add each source's `whole_epochs` and `last_draw`, the sampling cutoff for its partial epoch.

        With documents sorted by sampling hash (`draw`), the cutoff is the last hash that brings the cumulative word
        count closer to the target.
        """
        plan = targets.withColumn(
            "whole_epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        sizes_by_hash = self._sized.groupBy("source", "draw").agg(
            F.sum("size").alias("size")
        )
        cumulative_sizes = add_running_columns(
            sizes_by_hash, ["draw"], by=["source"], running={"so_far": "size"}
        )
        sample_condition = "so_far - size / 2 < target - whole_epochs * source_size"
        sampled = lookup(
            cumulative_sizes,
            plan,
            ["source"],
            "left_semi",
            sample_condition,
            "draw",
            self._sized,
        )
        return null_safe_join(
            plan,
            sampled.groupBy("source").agg(F.max("draw").alias("last_draw")),
            ["source"],
            "left",
        )


def _copies() -> Column:
    return expr("int(whole_epochs + IF(draw <= last_draw, 1, 0))")
