"""Check passage deduplication against a brute-force index of all sliding windows."""

import math
from itertools import groupby
from random import Random

import pytest

from feeproof.llm import prefix_doubling, shared_keys, suffix_dedup
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples
from tests.sessions import configured


def deduplicate_by_brute_force(rows, width):
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_key_by_window = {}
    for sort_key, data in sorted(encoded_docs, reverse=True):
        min_key_by_window.update(
            (data[start : start + width], sort_key)
            for start in range(len(data) - width + 1)
        )
    for (doc_id, _), (sort_key, data) in zip(rows, encoded_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_key_by_window[data[start : start + width]] < sort_key:
                removal_mask[start : start + width] = b"\1" * width
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
        ]
        spans = [
            {"start": run[0], "stop": run[-1] + 1}
            for is_removed, run in runs
            if is_removed
        ]
        retained_chunks = [
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        ]
        text = "".join(chunk.decode(errors="ignore") for chunk in retained_chunks)
        yield doc_id, len(data), sum(removal_mask), spans, b"".join(
            retained_chunks
        ), text


def assert_matches_brute_force(docs_df, rows, width):
    marked_df = suffix_dedup.mark_repeats(docs_df, width)
    assert collect_sorted_tuples(marked_df, "doc_id", *suffix_dedup.OUTPUTS) == sorted(
        deduplicate_by_brute_force(rows, width), key=repr
    )
    return marked_df


def test_handles_repeated_passages_duplicates_and_edge_cases(spark):
    rng = Random(1)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 40_000)
    letters = "".join(rng.choices("abcdefgh", k=200))
    texts = [
        f"{generate_text(rng, 30)} {passage[rng.randrange(60) :]} {generate_text(rng, 30)}"
        for _ in range(20)
    ]
    texts += [long_text, long_text, long_text[:90_000] + "edit" + long_text[90_003:]]
    texts += ["z" * 3000, "z" * 49, "az" + "z" * 70]
    texts += [
        letters,
        f"<{letters[:49]}>",
        f"<{letters[60:110]}>",
        f"{letters[:50]}{letters[100:150]}",
        letters[170:],
        letters[:20],
    ]
    texts += [
        f"é{letters[::-1]}😀",
        f"©{letters[::-1]}😁",
        2 * generate_text(rng, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    rows += [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, f"{duplicate_text} {passage}"),
        (2**62, duplicate_text),
    ]
    rows += [(None, passage), (None, null_id_text), (None, null_id_text)]
    rng.shuffle(rows)
    assert_conflicting_columns_preserved(
        assert_matches_brute_force(
            add_conflicting_columns(documents(spark, rows)), rows, 50
        ),
        *suffix_dedup.OUTPUTS,
    )


@pytest.mark.parametrize("width", [11, 50])
def test_matches_brute_force_with_multiple_blocks_passes_and_hot_keys(
    spark, monkeypatch, width
):
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 400)
    monkeypatch.setattr(suffix_dedup, "STRETCH", 128)
    monkeypatch.setattr(suffix_dedup, "MIN_SCRATCH_BYTES", 200_000)
    monkeypatch.setattr(shared_keys, "HOT_COUNT", 8)
    rng = Random(width)
    source = "".join(rng.choices("aaab", k=4000))
    starts_by_doc = [[rng.randrange(len(source)) for _ in range(5)] for _ in range(70)]
    rows = [
        (n, "".join(source[start : start + rng.randrange(150)] for start in starts))
        for n, starts in enumerate(starts_by_doc)
    ]
    rows += [(100 + n, source[:90]) for n in range(40)]
    with configured(spark, MULTI_PARTITION_CONF):
        assert_matches_brute_force(documents(spark, rows), rows, width)


def test_remove_repeats_preserves_schema_and_recomputes_n_chars(spark):
    passage = generate_text(Random(2), 30)
    rows = [
        (1, passage, "x"),
        (2, f"Éa:{passage}!", None),
        (3, passage, "y"),
        (4, None, "z"),
    ]
    docs_df = documents(spark, rows, "kept_text").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    deduped_df = suffix_dedup.remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df) == [
        (1, passage, "x", len(passage)),
        (2, "Éa:!", None, 4),
        (3, "", "y", 0),
        (4, None, "z", None),
    ]


def test_empty_input_returns_empty_output(spark):
    assert suffix_dedup.mark_repeats(documents(spark, [])).isEmpty()
