"""Test the n-gram language model against a recursive, dictionary-based modified Kneser-Ney reference."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest

from feeproof.llm import exchange, language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    split_lowercase_words,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = defaultdict(list)
        self.discounts = {}
        for n, counts in self.counts.items():
            self.discounts[n] = [
                0,
                *language_model.discounts(
                    [list(counts.values()).count(k) for k in (1, 2, 3, 4)]
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return backoff_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        return (
            count
            - discounts[min(count, 3)]
            + backoff_prob * sum(discounts[min(c, 3)] for c in successor_counts)
        ) / sum(successor_counts)


def generate_markov_text(random, num_steps):
    """Generate text from a Markov chain in which each word depends on the previous one."""
    word_ids = [random.randrange(40)]
    for _ in range(num_steps):
        word_ids.append((word_ids[-1] * 7 + int(random.paretovariate(1))) % 300)
    return " ".join(f"{random.choice('wW')}{word_id}" for word_id in word_ids)


def test_discounts_match_hand_computed_values():
    assert language_model.discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        language_model.discounts([5, 0, 0, 0])
        == language_model.discounts([1, 1, 90, 1])
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(exchange, "MAX_BUCKET_RECORDS", 500)
    random = Random(order)
    train_texts = [
        generate_markov_text(random, random.randrange(120)) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    train_texts += train_texts[:10]
    texts = [
        *train_texts[-25:],
        *(generate_markov_text(random, size) for size in [50] * 10 + [9000]),
        "w1 never w8 seen",
    ]
    model = language_model.train(
        documents(spark, [(None, text) for text in train_texts]), order
    )
    scored_df = language_model.score(
        add_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    assert_conflicting_columns_preserved(scored_df, "score")

    reference = ReferenceNgramModel(train_texts, order)
    token_counts = Counter(
        ngram[-1] for text in train_texts for ngram in reference.grams(text)
    )
    assert (model.train_tokens, model.distinct_tokens) == (
        token_counts.total(),
        len(token_counts),
    )
    for context in [ngram[:-1] for ngram in reference.grams("w1 w8 w57 never w3")]:
        assert sum(
            reference.probability((*context, word)) for word in [*token_counts, "never"]
        ) == pytest.approx(1)
    for doc_id, *actual in collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"
    ):
        ngrams = reference.grams(texts[doc_id])
        counts = [token_counts[ngram[-1]] for ngram in ngrams]
        base_score = sum(
            log10(
                (count + 0.5) / (token_counts.total() + 0.5 * (len(token_counts) + 1))
            )
            for count in counts
        )
        score = sum(log10(reference.probability(ngram)) for ngram in ngrams)
        assert actual == pytest.approx(
            [
                len(ngrams),
                sum(map(bool, counts)),
                base_score,
                score,
                10 ** (-score / len(ngrams)),
            ]
        )


def test_saved_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    random = Random(7)
    model_dir = str(tmp_path / "a model")
    train_df = documents(
        spark, [(i, generate_markov_text(random, 200)) for i in range(100)]
    )
    assert language_model.train(train_df, folder=model_dir) == language_model.load(
        spark, model_dir
    )
    with pytest.raises(ValueError, match="must not exist"):
        language_model.train(train_df, folder=model_dir)

    words = generate_markov_text(random, 500).split()
    docs_df = documents(
        spark, enumerate([" ".join(words), " ".join(random.sample(words, len(words)))])
    )
    original, shuffled = (
        language_model.score(docs_df, language_model.load(spark, model_dir))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        10 * original.perplexity < shuffled.perplexity
        and original.score > original.base_score
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = language_model.train(documents(spark, []))
    assert collect_sorted_tuples(
        language_model.score(documents(spark, [(1, "a b")]), model)
    ) == [(1, "a b", 3, 0, 0.0, 0.0, 1.0)]
    assert language_model.score(documents(spark, []), model).isEmpty()
