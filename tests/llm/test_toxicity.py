"""Evaluate positive-unlabelled (PU) toxicity learning on unseen documents. All toxic terms are synthetic."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from feeproof.llm import toxicity
from feeproof.llm.words import hash_strings
from feeproof.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples


def generate_text_for_label(rng, is_toxic):
    words = generate_text(rng, rng.randint(10, 150)).split()
    for _ in range(rng.randint(2, 4) * is_toxic):
        toxic_term = rng.choice(["wyrx", "Jorkel!", f"quux{rng.randrange(10**6)}"])
        words.insert(rng.randrange(len(words)), toxic_term)
    return " ".join(words)


def generate_rare_words(rng, count):
    return " ".join("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(count))


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    """Train a bagged model on a corpus that is 40% toxic, with only a few of the toxic documents labelled."""
    rng = Random(1)
    rows = [(n, generate_text_for_label(rng, n % 5 < 2)) for n in range(2000)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    label_rows = [(n, int(n % 5 < 2)) for n in range(300)] + [
        (0, 1),
        (2, 1),
        (None, 1),
        (400, None),
        (-1, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "BAG_ROWS", 700)
        return toxicity.train_from_labels(
            add_conflicting_columns(documents(spark, rows + rows[:5])),
            labels(spark, label_rows),
        )


def test_classifies_unseen_documents(spark, model):
    rng = Random(2)
    scored_df = toxicity.score(
        documents(
            spark, [(n, generate_text_for_label(rng, n % 2)) for n in range(600)]
        ),
        model,
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == n % 2
                for n, score in collect_sorted_tuples(scored_df, "doc_id", "score")
            ]
        )
        >= 0.98
    )


def test_heavily_duplicated_long_toxic_text_does_not_skew_model(spark):
    rng = Random(4)
    duplicate_text = f"{generate_rare_words(rng, 1500)} wyrx wyrx Jorkel!"
    rows = [
        (n, generate_text_for_label(rng, n % 5 == 0) if n < 1000 else duplicate_text)
        for n in range(1500)
    ]
    labels_df = labels(
        spark, [(n, int(n % 5 == 0 or n >= 1000)) for n in range(1, 1500, 3)]
    )
    model = toxicity.train_from_labels(documents(spark, rows), labels_df)

    holdout_df = documents(
        spark,
        [(n, generate_text_for_label(rng, n % 2)) for n in range(400)]
        + [(401, duplicate_text)],
    )
    retained_ids = [
        n
        for (n,) in collect_sorted_tuples(
            toxicity.drop_toxic(holdout_df, model), "doc_id"
        )
    ]
    assert sum(n % 2 for n in retained_ids) <= 4 and 401 not in retained_ids
    assert sum(n % 2 == 0 for n in retained_ids) >= 196

    deduped_model = toxicity.train_from_labels(documents(spark, rows[:1001]), labels_df)
    assert (
        np.array_equal(model.weights, deduped_model.weights)
        and model.bias == deduped_model.bias
    )


def test_selects_all_discriminative_features(spark):
    shared_text = generate_rare_words(Random(5), 1500)
    rows = [(n, f"{shared_text} {n}" if n < 4 else str(n)) for n in range(100)]
    model = toxicity.train(documents(spark, rows[:4]), documents(spark, rows), 0.04)
    assert np.isin(hash_strings(pa.array(shared_text.split())), model.features).all()


def test_selects_rare_toxic_term_among_many_frequent_words(spark):
    neutral_text = generate_rare_words(Random(7), 40_000)
    rows = [(n, f"{neutral_text} {n}" + " wyrx" * (n < 2)) for n in range(40)]
    model = toxicity.train(documents(spark, rows[:3]), documents(spark, rows), 3 / 40)
    assert np.isin(hash_strings(pa.array(["wyrx"])), model.features).all()
    assert not np.isin(
        hash_strings(pa.array(neutral_text.split())), model.features
    ).any()


def test_trains_on_examples_across_bags_with_or_without_broadcast(spark, monkeypatch):
    toxic_terms = generate_rare_words(Random(6), 20).split()
    rows = [(n, f"{toxic_terms[n % 20]} {n}" if n < 80 else str(n)) for n in range(800)]
    examples_df = documents(spark, rows[:80])
    corpus_df = documents(spark, rows + rows[70:90])
    model = toxicity.train(examples_df, corpus_df, 0.1, max_examples=20)
    scores = dict(
        collect_sorted_tuples(
            toxicity.score(documents(spark, enumerate(["", *toxic_terms])), model),
            "text",
            "score",
        )
    )
    assert all(scores[term] > scores[""] for term in toxic_terms)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert np.array_equal(
        toxicity.train(examples_df, corpus_df, 0.1, max_examples=20).weights,
        model.weights,
    )


def test_scores_full_text_and_treats_edge_cases_as_non_toxic(spark, model):
    clean_text = generate_text(Random(3), 50) + " filler" * 200_000
    rows = [
        (1, clean_text),
        (2, f"{clean_text} wyrx jorkel, quuxest"),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_tuples(toxicity.score(docs_df, model), "score")
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sorted(
        rows[:1] + rows[2:], key=repr
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert toxicity.drop_toxic(docs_df.limit(0), model).isEmpty()


def test_overfitting_does_not_drive_risk_negative():
    # Each example has a unique feature, so the uncorrected risk would fall to -prior.
    size, prior = 50, 0.3
    toxic = toxicity.SparseMatrix(size, np.arange(size), np.arange(size), np.ones(size))
    unlabelled = toxicity.SparseMatrix(200, *np.empty((2, 0), int), np.empty(0))
    *weights, bias = toxicity.fit(toxic, unlabelled, size, prior)
    toxic_scores, unlabelled_score = (
        1 / (1 + np.exp(-logits)) for logits in (np.array(weights) + bias, bias)
    )
    assert unlabelled_score - prior * toxic_scores.mean() > -0.03


@pytest.mark.parametrize(
    ("rows", "known"),
    [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 0), (2, 1)])],
)
def test_scores_zero_without_usable_training_examples(spark, rows, known):
    model = toxicity.train_from_labels(documents(spark, rows), labels(spark, known))
    assert collect_sorted_tuples(
        toxicity.score(documents(spark, [(1, "a")]), model), "score"
    ) == [(0.0,)]
