"""Test per-source targets against hand-computed values, and check that the sampled mixture meets its targets."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from feeproof.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.rows import collect_records, collect_sorted_tuples


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (32, [20, 8, 4, 0, 0]),
        (80, [20, 40, 20, 0, 0]),
        (150, [20, 60, 70, 0, 0]),
        (9000, [20, 60, 2000, 0, 0]),
        (0, [0, 0, 0, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_budget_by_weight(spark, budget, targets):
    rows = [(0, 10, 5.0), (1, 30, 2.0), (2, 1000, 1.0), (3, 0, 9.0), (4, 50, 0.0)]
    sources_df = table(
        spark, rows, source=pa.int64(), source_size=pa.int64(), weight=pa.float64()
    )
    allocations = collect_sorted_tuples(
        mixing.water_fill(sources_df, budget, max_epochs=2), "source", "target"
    )
    assert [target for _, target in allocations] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "a10", "a2", "￮", "😀", None]
    weights_df = mixing.assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources * 2], "source"),
        (5, 2, 1),
    )
    assert dict(collect_sorted_tuples(weights_df)) == dict(zip(sources, [5, 2, 1] * 3))


def test_mixture_meets_targets_regardless_of_partitioning(spark):
    random = Random(1)
    sources = ["hot"] * 6 + ["small", "even", "even", None, None, "unweighted"]
    rows = [
        (i, generate_text(random, random.randrange(40)), random.choice(sources))
        for i in range(1500)
    ]
    rows += (
        [(None, text, "even") for text in EDGE_CASE_TEXTS]
        + rows[:3]
        + [(-1, None, "bare"), (-2, "a " * 3000, "one")]
    )
    weight_rows = [
        ("hot", 1.0),
        ("small", 9.0),
        ("even", 1.0),
        (None, 0.5),
        (None, 0.5),
        ("bare", 3.0),
        ("one", 4.0),
    ]
    weights_df = table(
        spark,
        [*weight_rows, ("absent", 5.0), ("unweighted", None)],
        source=pa.string(),
        weight=pa.float64(),
    )
    docs_df = add_conflicting_columns(documents(spark, rows, "source"))
    mixture = mixing.Mixture(docs_df, weights_df, ratio=1.0, max_epochs=2)

    counts = collect_records(mixture.counts())
    assert Counter((r["doc_id"], r["size"]) for r in counts) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    targets = {row["source"]: row["target"] for row in counts}
    sampled_sizes = Counter()
    for row in counts:
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
        assert abs(row["copies"] - row["target"] / (row["source_size"] or 1)) < 1
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in counts))
    assert (
        targets["unweighted"] == 0
        and targets["one"] == 6000
        and targets["hot"] == targets["even"] == targets[None]
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )

    mixed_df = mixture.documents()
    assert_conflicting_columns_preserved(mixed_df)
    assert collect_sorted_tuples(mixed_df, "doc_id") == sorted(
        ((r["doc_id"],) for r in counts for _ in range(r["copies"])), key=repr
    )
    assert collect_sorted_tuples(
        mixing.Mixture(docs_df.repartition(5), weights_df, 1.0, 2).counts()
    ) == collect_sorted_tuples(mixture.counts())
    assert collect_sorted_tuples(
        mixing.Mixture(docs_df, weights_df, 1.0, 2, seed=1).counts()
    ) != collect_sorted_tuples(mixture.counts())


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], "source")
    assert (
        mixing.Mixture(docs_df, mixing.assign_cyclic_weights(docs_df, [1]), 1.5, 2)
        .documents()
        .isEmpty()
    )
