"""Check quality metrics against plain Python, and the guarantee against exact binomial sums and unlabelled documents."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

import pyarrow as pa
import pytest

from feeproof.llm import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.rows import collect_records, collect_sorted_tuples
from tests.sessions import get_query_plan


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, fails = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        fails,
    )


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(1)
    vocab = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "a bc d ab c d",
        "x\nx\n x\n\n\nx\r\nx\n \n \n",
    ]
    texts += [
        " ".join(vocab[:size] + vocab[:repeated])
        for size, repeated in ((49, 0), (50, 0), (45, 15), (44, 15))
    ]
    texts += ["".join(rng.choices("aab \n#é", k=200)) for _ in range(50)] + [
        generate_text(rng, 60_000),
        "#*$%&|<>!",
    ]
    rows = [(n % 60 or None, text, None) for n, text in enumerate(texts + texts[:3])]
    metrics_df = quality_rules.compute_quality_measures(
        add_conflicting_columns(documents(spark, rows, "lang"))
    )
    assert collect_sorted_tuples(metrics_df) == sorted(
        ((doc_id, None, *compute_quality_metrics(text)) for doc_id, text, _ in rows),
        key=repr,
    )


@pytest.mark.parametrize(("alpha", "level"), [("0.05", "0.0125"), ("0.3", "0.001")])
def test_max_allowed_failures_matches_exact_binomial_cdf(spark, alpha, level):
    def compute_exact_limit(n, p=Fraction(alpha)):
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 2))
        return sum(probability <= Fraction(level) for probability in cdf) - 1

    sizes = [1, 19, 20, 85, 86, 500, 2500]
    allowed = quality_rules.max_allowed_failures("n", float(alpha), float(level))
    actual_df = table(spark, zip(sizes), n=pa.int64()).select(
        "n", allowed.alias("allowed")
    )
    assert dict(collect_sorted_tuples(actual_df)) == {
        n: compute_exact_limit(n) for n in sizes
    }


def test_keeps_good_documents_and_filters_low_quality_per_stratum(spark):
    rng, rows, ground_truth = Random(2), [], {}
    # Good "code" documents are as symbol-heavy as low-quality ones in other strata. "rare" has too few labels.
    for lang, size, symbols in (
        ("plain", 2000, 3),
        (None, 900, 3),
        ("code", 900, 90),
        ("rare", 60, 3),
    ):
        for _ in range(size):
            is_good = lang == "code" or rng.random() < 0.6
            text = generate_text(rng, 60) + "#" * (
                rng.randrange(symbols) if is_good else rng.randint(30, 120)
            )
            ground_truth[len(rows)] = is_good
            rows.append((len(rows), text, lang))
    labels_df = labels(
        spark,
        [(n, int(is_good)) for n, is_good in ground_truth.items() if n % 2]
        + [(None, 0), (0, None), (1, 2)],
    )
    metrics_df = quality_rules.compute_quality_measures(
        documents(spark, rows, "lang").repartition(4)
    ).cache()
    rules = quality_rules.QualityRules(metrics_df, labels_df)
    evaluated_df = rules.judge(metrics_df)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(evaluated_df))

    unlabelled = collect_sorted_tuples(
        evaluated_df.where("doc_id % 2 = 0"), "doc_id", "stratum", "kept"
    )
    confusion = Counter(
        (lang, ground_truth[n], is_kept) for n, lang, is_kept in unlabelled
    )
    for lang in ("plain", None, "code", "rare"):
        assert confusion[lang, True, False] <= 0.05 * (
            confusion[lang, True, False] + confusion[lang, True, True]
        )
    assert all(
        confusion[lang, False, True] <= 0.03 * confusion[lang, False, False]
        for lang in ("plain", None)
    )
    assert confusion["rare", False, False] == 0
    strata = {row["stratum"]: row for row in collect_records(rules.strata)}
    assert (
        set(strata) == {"plain", None, "code"}
        and strata["plain"]["slack"] == 0 < strata["code"]["slack"]
    )
    assert (
        0
        < strata["code"]["lost"]
        <= strata["code"]["allowed"]
        < 0.05 * strata["code"]["good"]
    )
    metrics_df.unpersist()


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(
        spark,
        [(1, None, "en"), (2, "#### " + generate_text(Random(3), 60), "en")],
        "lang",
    )
    assert collect_sorted_tuples(
        quality_rules.evaluate_quality(docs_df, labels(spark, [])), "doc_id", "kept"
    ) == [(1, False), (2, True)]
    assert quality_rules.evaluate_quality(
        docs_df.limit(0), labels(spark, [(1, 1)])
    ).isEmpty()
