"""Test that sequence packing round-trips the exact token ids produced by tokenizing each full document."""

import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feeproof.llm import arrays, packing
from feeproof.llm.documents import MAX_BATCH_BYTES_KEY, small_batches
from feeproof.llm.tokenizer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_records
from tests.sessions import get_query_plan

END, PAD = 2, 70_000
EDGE_CASE_FRAGMENTS = [
    *"aZ.,'s1é́̈İΣ가😀 \n \x1c\x85",
    "'S",
    "'ll",
    "word",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(spark, name, by_word):
    encoder = Encoder(spark, get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize("window", [7, 4096])
def test_packing_fills_sequences_and_round_trips_documents(spark, window):
    random = Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = list(
        enumerate(
            [generate_text(random, random.randrange(90)) for _ in range(80)]
            + [generate_text(random, 9000), *EDGE_CASE_TEXTS]
        )
    )
    rows += [rows[0], rows[0], (None, "no id")]
    chunks_df = packing.pack_documents(
        add_conflicting_columns(documents(spark, rows)).repartition(5),
        get_tokenizer_path(),
        END,
        window,
    )

    token_stream, ids_by_doc = [], defaultdict(list)
    for chunk in sorted(
        collect_records(chunks_df),
        key=lambda chunk: (chunk["sequence_id"], chunk["offset"]),
    ):
        ids, doc_token_ids = (
            np.frombuffer(chunk["ids"], "<u4").tolist(),
            ids_by_doc[tuple(chunk.values())[:3]],
        )
        assert (chunk["sequence_id"], chunk["offset"]) == divmod(
            len(token_stream), window
        )
        assert (
            chunk["start"] == len(doc_token_ids)
            and 0 < chunk["length"] == len(ids) <= window - chunk["offset"]
        )
        token_stream += ids
        doc_token_ids += ids
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids)) for (doc_id, _, _), ids in ids_by_doc.items()
    ) == Counter(expected)
    assert all(len(ids) == doc_tokens for (_, _, doc_tokens), ids in ids_by_doc.items())

    sequences = collect_records(
        packing.assemble_sequences(chunks_df, PAD, window).orderBy("sequence_id")
    )
    padded_stream = token_stream + [PAD] * (-len(token_stream) % window)
    assert (
        np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4").tolist()
        == padded_stream
    )
    assert all(
        sum(boundary["length"] for boundary in row["boundaries"]) == row["n_tokens"]
        for row in sequences
    )


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_documents(
        documents(spark, []), get_tokenizer_path(), END
    ).isEmpty()


def test_chunks_materialized_token_ids_without_python_udf_or_shuffle(spark):
    chunks_df = packing.pack_documents(
        documents(spark, [(1, "a b c"), (2, "d e f g h")]).coalesce(1),
        get_tokenizer_path(),
        END,
        4,
    )
    assert not any(
        operator in get_query_plan(chunks_df)
        for operator in ("Arrow", "Python", ") Exchange")
    )
    actual = chunks_df.selectExpr(
        "doc_id", "start", "length", "sequence_id", "offset", "octet_length(ids)"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 0, 4, 0, 0, 16),
        (2, 0, 4, 1, 0, 16),
        (2, 4, 2, 2, 0, 8),
    ]


def test_limits_tokenizer_batch_size_for_long_texts(spark, monkeypatch):
    docs_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 10000) AS text"
    )
    original_map_in_arrow = type(docs_df).mapInArrow
    max_bytes = arrays.BATCH_BYTES + 60_000

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_with_size_check)
    assert (
        packing.pack_documents(docs_df, get_tokenizer_path(), END)
        .selectExpr("sum(length)")
        .first()[0]
        == 300 * 10_001
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    with small_batches(session):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
