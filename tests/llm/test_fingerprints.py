"""Test fingerprints against reference implementations, and similarity scores against texts with known overlap."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa

from feeproof.llm import arrays, fingerprints
from feeproof.llm.fingerprints import CLASSES, MIN_VOTES, WINDOW, fingerprint, likeness
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples


def test_rolling_entropy_matches_per_window_entropy():
    data = (generate_text(Random(1), 100) + "a" * 100).encode() + bytes(range(256))
    histograms = [
        Counter(data[start : start + WINDOW]).values()
        for start in range(len(data) - WINDOW + 1)
    ]
    expected = np.array(
        [
            -sum(n / WINDOW * log2(n / WINDOW) for n in counts) / 6 * 1000
            for counts in histograms
        ]
    )
    actual = fingerprints.entropy_classes(np.frombuffer(data, np.uint8))
    assert (actual.min(), actual.max()) == (0, CLASSES - 1) and (
        abs(expected - 0.5 - actual) <= 0.501
    ).all()


def test_selects_features_that_reach_min_votes(monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 200)
    random = Random(2)
    ranks = np.array([*random.sample(range(CLASSES), CLASSES), CLASSES], np.int32)
    data, offsets = arrays.get_byte_buffers(
        pa.array(
            [
                generate_text(random, 300),
                "",
                "x" * 64,
                "ab" * 200,
                generate_text(random, 20),
            ]
        )
    )
    expected = []
    for start, stop in zip(offsets, offsets[1:]):
        doc_ranks = (
            ranks[fingerprints.entropy_classes(data[start:stop])]
            if stop > start
            else []
        )
        windows = (
            range(max(end - WINDOW, 0), min(end, len(doc_ranks)))
            for end in range(1, len(doc_ranks) + WINDOW)
        )
        votes = Counter(
            min(window, key=doc_ranks.__getitem__) for window in windows if window
        )
        expected += [
            start + position for position, count in votes.items() if count >= MIN_VOTES
        ]
    assert fingerprints._select_features(data, offsets, ranks).tolist() == expected


def test_rare_entropy_classes_rank_before_common_and_low_entropy_classes(spark):
    ranks = fingerprints.fit_rarity_ranks(
        documents(spark, [(1, "abcd" * 100), (2, "abcdefgh" * 10), (3, None)])
    )
    unseen = ranks[900]
    rare = ranks[500]
    common = ranks[333]
    low_entropy = ranks[0]
    assert unseen < rare < common < low_entropy and sorted(ranks) == list(
        range(CLASSES)
    )


def test_similarity_is_symmetric_and_reflects_text_overlap(spark):
    random = Random(3)
    text = generate_text(random, 1200)
    other_text = generate_text(random, 1200)
    long_text = generate_text(random, 100_000)
    cases = [
        (text, text, 1, 1),
        (text, text[: len(text) // 2] + other_text[: len(text) // 2], 0.35, 0.65),
        (text, text[2000:4000], 0.85, 1),
        (text, f"Shifted. {text}", 0.95, 1),
        (text, other_text, 0, 0.1),
        (
            long_text,
            long_text[: len(long_text) // 2] + generate_text(random, 50_000),
            0.45,
            0.55,
        ),
        (long_text, "short", 0, 0),
        ("short", "other", 0, 0),
        ("", None, 1, 1),
        (None, text, 0, 0),
    ]
    docs_df = documents(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], "other"
    )
    ranks = fingerprints.fit_rarity_ranks(docs_df)
    digests_df = docs_df.select(
        "doc_id",
        fingerprint("text", ranks).alias("a"),
        fingerprint("other", ranks).alias("b"),
    )
    for i, score_ab, score_ba in digests_df.select(
        "doc_id", likeness("a", "b"), likeness("b", "a")
    ).collect():
        assert cases[i][2] <= score_ab == score_ba <= cases[i][3]


def test_fingerprint_depends_only_on_text(spark):
    random = Random(4)
    texts = [
        generate_text(random, size) for size in (3, 12, 14, 500, 40_000)
    ] + EDGE_CASE_TEXTS
    docs_df = add_conflicting_columns(
        documents(
            spark, [(None, text) for text in random.sample(texts * 3, 3 * len(texts))]
        )
    )
    fingerprinted_df = fingerprints.with_fingerprints(docs_df)
    actual = {
        (text or "", digest)
        for text, digest in collect_sorted_tuples(
            fingerprinted_df, "text", "fingerprint"
        )
    }
    assert (
        len(actual) == len({digest for _, digest in actual}) == len(texts) - 1
        and ("", "") in actual
    )
    assert_conflicting_columns_preserved(fingerprinted_df, "fingerprint")
    assert fingerprints.with_fingerprints(docs_df.limit(0)).isEmpty()
