"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from feeproof.llm import jaccard_join, shared_keys
from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples


def get_shingles(text, shingle_size=5):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def cluster_by_brute_force(rows, threshold=Fraction(3, 4), shingle_size=5):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = find_connected_components(range(len(rows)), links(sets, threshold))
    return sorted(
        (
            (doc_id, len(sets[i]), rows[components[i]][0])
            for i, (doc_id, _) in enumerate(rows)
        ),
        key=repr,
    )


def apply_random_edits(random, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[random.randrange(len(words))] = f"edit{random.randrange(10**6)}"
    return " ".join(words)


def generate_small_sets(seed):
    """Generate documents from a small vocabulary so that many pairs fall on each side of any similarity threshold."""
    random = Random(seed)
    return [
        (i, " ".join(random.sample("abcdefghijklmnopqr", random.randint(1, 11))))
        for i in range(350)
    ]


def test_clusters_match_brute_force_on_variants_chains_and_edge_cases(spark):
    random = Random(1)
    base_text = generate_text(random, 150)
    template = generate_text(random, 100)
    long_text = generate_text(random, 30_000)
    texts = [
        apply_random_edits(random, base_text, random.randrange(6)) for _ in range(60)
    ]
    texts += [
        f"{template} {generate_text(random, random.randint(5, 40))}" for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(random, long_text, 200),
        long_text[:50_000],
        generate_text(random, 100),
    ]
    for _ in range(15):
        texts.append(apply_random_edits(random, texts[-1], 2))
    unique_words = [f"w{i}" for i in range(200)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:44],
            unique_words[:34],
            unique_words[100:144],
            unique_words[100:133],
        )
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one two one two",
        "É",
        "é",
        "ha " * 500,
        "ha " * 5,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        (None, base_text),
        (None, "no id"),
        (None, "no id"),
        (3, template),
        (3, template),
    ]
    assert collect_sorted_tuples(
        jaccard_join.cluster_near_duplicates(
            add_conflicting_columns(documents(spark, rows))
        )
    ) == cluster_by_brute_force(rows)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 3)])
def test_clusters_match_brute_force_with_hot_keys(spark, monkeypatch, threshold):
    monkeypatch.setattr(shared_keys, "HOT_COUNT", 120)
    rows = generate_small_sets(threshold.numerator)
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), threshold, words=1
    )
    assert collect_sorted_tuples(clusters_df) == cluster_by_brute_force(
        rows, threshold, 1
    )


def test_similar_pairs_and_membership_match_brute_force(spark):
    rows = generate_small_sets(5)
    sets = [get_shingles(text, 1) for _, text in rows]
    pairs_df, membership_df = jaccard_join.find_similar_pairs(
        documents(spark, rows), words=1
    )
    assert dict(collect_sorted_tuples(membership_df)) == {
        i: sets.index(shingles) for i, shingles in enumerate(sets)
    }
    distinct_pairs = [
        (i, j)
        for i, j in links(sets, Fraction(3, 4))
        if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]
    assert sorted(collect_sorted_tuples(pairs_df)) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in distinct_pairs
    ]


def test_deduplicates_large_cluster_with_linear_number_of_comparisons(
    spark, monkeypatch
):
    random = Random(3)
    pair_counts = []
    original_verify = jaccard_join._GroupJoin._verified
    monkeypatch.setattr(
        jaccard_join._GroupJoin,
        "_verified",
        lambda join, pairs_df: pair_counts.append(pairs_df.count())
        or original_verify(join, pairs_df),
    )
    base_text = generate_text(random, 120)
    rows = [
        (i, apply_random_edits(random, base_text, i % 2)) for i in range(5, 3000)
    ] + [(5, base_text), (None, base_text)]
    rows += [(1, None), (2, ""), (3, "alone"), (3, "alone")]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ] and sum(pair_counts) < len(rows)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).isEmpty()
