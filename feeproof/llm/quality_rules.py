"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

The procedure follows Angelopoulos et al., "Learn then Test" (2021). A third of the labelled documents are used to fit
a candidate cutoff for each rule, and the rest are the holdout set. In each stratum, such as a language, the cutoffs are
tested with decreasing slack, starting from the most lenient, for as long as an exact binomial test shows that at most
`alpha` of good documents would be rejected. Fixed-sequence testing needs no correction within a stratum, and a
Bonferroni correction is applied across strata, so the bound holds in all strata at once with probability 1 - `delta`.

A stratum with too few good labels to reach significance gets no cutoffs. The guarantee covers documents that pass the
base rules, and assumes the labelled ones are a random sample. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lead,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from feeproof.llm.documents import WORD_PATTERN, get_consistent_labels, null_as_empty
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.sources.scratch import Workspace, spool

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ALPHA = 0.05
DELTA = 0.05

# Each rule is a score from 0 to 1, where higher suggests lower quality. Cutoffs are quantized to LEVELS steps.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(word_chars + 20 * n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
}
LEVELS = 1000
# Slack relaxes every cutoff: 0 keeps the candidate cutoff, and MAX_SLACK rejects nothing.
MAX_SLACK = 1000
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
WINDOWS_SCHEMA = (
    "array<struct<words: struct<a: string, b: string, c: string>, place: int>>"
)


def compute_quality_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the `MEASURES` computed over the full `text`, and `base_failed` for each document.

    `word_chars` counts the code points in words, and `n_symbols` the characters `#*$%&|<>`. `n_lines` counts lines with
    a word, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words in a repeated trigram.
    A text fails the base rules if it has fewer than MIN_WORDS words or more than MAX_REPEAT_PERCENT are repeated.
    """
    # Sorting makes equal trigrams adjacent, so finding repeats is O(n log n) for a text of any length.
    shifted = [f"slice(words, {n + 1}, greatest(size(words) - 2, 0))" for n in range(3)]
    trigrams = f"arrays_zip(arrays_zip({', '.join(shifted)}), sequence(0, greatest(size(words) - 3, 0)))"
    is_repeated = (
        "w.words = get(windows, n - 1).words OR w.words = get(windows, n + 1).words"
    )
    repeat_positions = f"flatten(transform(filter(windows, (w, n) -> {is_repeated}), w -> sequence(w.place, w.place + 2)))"
    fails_base = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        docs.select(
            "doc_id", col(stratum).alias("stratum"), null_as_empty().alias("text")
        )
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", sort_array(expr(trigrams)).cast(WINDOWS_SCHEMA))
        .selectExpr(
            "doc_id",
            "stratum",
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct({repeat_positions}))) AS n_repeat_words",
            "bigint(size(lines)) AS n_lines",
        )
        .withColumn("base_failed", expr(fails_base))
    )


class QualityRules:
    """Cutoffs for document quality `measures`, calibrated on `labels` (`doc_id`, `quality`: 1 is good, 0 is bad).

    Calibration rows are deduplicated by id. Null ids and ids with conflicting labels or measures are excluded.
    """

    def __init__(
        self,
        measures: DataFrame,
        labels: DataFrame,
        alpha: float = ALPHA,
        delta: float = DELTA,
    ) -> None:
        if not (0 < alpha < 1 and 0 < delta < 0.5):
            raise ValueError(
                "alpha must lie between 0 and 1, and delta between 0 and 0.5"
            )
        row = struct("stratum", *MEASURES)
        by_id = (
            measures.filter("NOT base_failed")
            .groupBy("doc_id")
            .agg(F.min(row).alias("a"), F.max(row).alias("b"))
        )
        labelled = (
            by_id.filter("a = b")
            .select("doc_id", "a.*")
            .join(get_consistent_labels(labels, "quality"), "doc_id")
        )
        is_train = pmod(xxhash64(col("doc_id").cast("long")), lit(3)) == 0
        with Workspace("quality") as workspace:
            examples = workspace.spool(labelled)
            #: The quantized score above which each selected rule rejects a document, before slack is applied.
            self.cutoffs = _propose_cutoffs(examples.filter(is_train))
            holdout = examples.filter(~is_train & col("label")).select(
                "stratum", self._needed_slack().alias("needs")
            )
            #: Per calibrated `stratum`: its `slack`, its count of `good` holdout documents, and the rejections (`lost`).
            self.strata = spool(
                _calibrate_slack(
                    workspace.spool(holdout.groupBy("stratum", "needs").count()),
                    alpha,
                    delta,
                )
            )

    def judge(self, measures: DataFrame) -> DataFrame:
        """Add `failed_rules`, the names of the calibrated rules that reject a row, and the `kept` flag."""
        with_slack = lookup(
            measures,
            self.strata.select("stratum", "slack"),
            ["stratum"],
            spread_by="doc_id",
        )
        failed_rules = [
            when(self._slack_for(rule) > col("slack"), rule) for rule in self.cutoffs
        ]
        return (
            with_slack.withColumn(
                "failed_rules",
                array_compact(array(*failed_rules).cast("array<string>")),
            )
            .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
            .drop("slack")
        )

    def _slack_for(self, rule: str) -> Column:
        """Return the minimum slack at which a document passes `rule`."""
        return ceil(
            (_quantize_rule_score(rule) - self.cutoffs[rule])
            * MAX_SLACK
            / (LEVELS - self.cutoffs[rule])
        )

    def _needed_slack(self) -> Column:
        return array_max(
            array(lit(0).cast("long"), *map(self._slack_for, self.cutoffs))
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    alpha: float = ALPHA,
    delta: float = DELTA,
) -> DataFrame:
    """Compute measures for all documents, calibrate the rules on the labelled ones, and apply them to every row.

    Null text is treated as empty and fails the base rules. Null is a valid stratum. Rows with null or duplicate ids are
    all evaluated, extra columns are ignored, and empty input gives empty output. Without labels only base rules apply.
    """
    measures = spool(compute_quality_measures(docs, stratum), "measures")
    return QualityRules(measures, labels, alpha, delta).judge(measures)


def max_allowed_failures(trials: str, alpha: float, significance: float) -> Column:
    """Return the maximum failures in `trials` that still bound the rate by `alpha`, or -1 if even 0 do not.

    This is the largest k with P(Binomial(trials, alpha) <= k) <= significance, equivalent to a Clopper-Pearson upper
    bound of at most `alpha`. Terms are summed in log space to avoid underflow.
    """
    log_pmf_zero = f"{trials} * log1p(-{alpha}D)"
    log_pmf = f"(s.term + ln(({trials} - k) / (k + 1) * {alpha / (1 - alpha)}D))"
    log_cdf = f"greatest(s.total, {log_pmf}) + log1p(exp(-abs(s.total - {log_pmf})))"
    return expr(f"""aggregate(
            sequence(0L, floor({trials} * {alpha}D)),
            struct({log_pmf_zero} AS term, {log_pmf_zero} AS total, -1L AS most),
            (s, k) -> struct({log_pmf} AS term, {log_cdf} AS total, IF(s.total <= ln({significance}D), k, s.most) AS most),
            s -> s.most)""")


def _quantize_rule_score(rule: str) -> Column:
    return expr(f"ceil({RULES[rule]} * {LEVELS})")


def _propose_cutoffs(examples: DataFrame) -> dict[str, int]:
    """Return the highest-gain cutoff for each rule that rejects clearly more bad documents than good ones."""
    levels = array(
        *(
            struct(lit(rule).alias("rule"), _quantize_rule_score(rule).alias("level"))
            for rule in RULES
        )
    )
    # Each window partition has at most LEVELS + 1 rows.
    level_window = Window.partitionBy("rule").orderBy(desc("level"))
    best_cutoffs = (
        examples.select("label", inline(levels))
        .groupBy("rule", "level")
        .agg(expr("sum(IF(label, -1, 1)) AS gain"), count("*").alias("rejected"))
        .select(
            "rule",
            F.sum("gain").over(level_window).alias("gain"),
            F.sum("rejected").over(level_window).alias("rejected"),
            floor((col("level") + lead("level").over(level_window)) / 2).alias(
                "cutoff"
            ),
        )
        .filter("cutoff IS NOT NULL AND gain > sqrt(rejected)")
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff")).cutoff)
    )
    return dict(sorted(map(tuple, best_cutoffs.collect())))


def _calibrate_slack(slack_counts: DataFrame, alpha: float, delta: float) -> DataFrame:
    """Find each stratum's minimum passing slack from the `count` of good documents per required slack (`needs`)."""
    stratum_sizes = slack_counts.groupBy("stratum").agg(F.sum("count").alias("good"))
    significance = delta / max(stratum_sizes.count(), 1)
    limits = stratum_sizes.withColumn(
        "allowed", max_allowed_failures("good", alpha, significance)
    ).filter("allowed >= 0")
    # Each window partition has at most MAX_SLACK + 1 rows. Reducing slack never rejects fewer documents, so testing
    # stops at the first failure.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(desc("needs"))
    )
    return (
        null_safe_join(
            slack_counts.withColumn("lost_below", cumulative_count), limits, ["stratum"]
        )
        .filter("lost_below > allowed")
        .groupBy("stratum", "good", "allowed")
        .agg(F.max("needs").alias("slack"), expr("min(lost_below - count) AS lost"))
    )
