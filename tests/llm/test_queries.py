"""Test the built-in corpus queries and the pipeline on sample tables and synthetic cases."""

import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from feeproof.llm import queries
from tests.brute_force import compute_roc_auc
from tests.comparison import assert_tables_equal, run_sql, get_reference_sql
from tests.llm.corpus import documents, generate_text, table
from tests.llm.test_packing import get_tokenizer_path
from tests.rows import collect_records, collect_sorted_tuples


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, small, query):
    assert_tables_equal(
        query(spark, small.folder), run_sql(get_reference_sql(query), small.folder)
    )


def test_toxicity_generalises_to_holdout_without_label_leakage(spark, medium, tmp_path):
    scores_df = queries.toxicity_scores(spark, medium.folder)
    labels_df = spark.read.parquet(f"{medium.folder}/labels.parquet")
    holdout_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in holdout_pdf["doc_id"]
    )
    assert compute_roc_auc(holdout_pdf["score"], holdout_pdf["toxic"] == 1) >= 0.8
    assert (holdout_pdf["predicted"] == holdout_pdf["toxic"]).mean() >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{medium.folder}/documents.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores_df)


def test_toxicity_stage_trains_on_all_folds(spark, tmp_path):
    rng = Random(2)
    toxic_ids = {
        n
        for n in range(300)
        if zlib.crc32(str(n).encode()) % 5 == queries.TOXICITY_HOLDOUT
    }
    # "wyrx" is a synthetic toxic term.
    docs_df = documents(
        spark,
        [
            (n, generate_text(rng, 100) + " wyrx wyrx" * (n in toxic_ids))
            for n in range(300)
        ],
    )
    labels_df = table(
        spark,
        [(n, int(n in toxic_ids)) for n in range(140)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    filtered_df = corpus_pipeline.drop_toxic(spark, docs_df, str(tmp_path))
    assert {n for (n,) in collect_sorted_tuples(filtered_df, "doc_id")} == set(
        range(300)
    ) - toxic_ids


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    get_tokenizer_path()
    rng = Random(1)
    # "wyrx" is a synthetic toxic term.
    texts = {
        n: generate_text(rng, 100) + " wyrx wyrx" * (n % 7 == 0) for n in range(300)
    }
    texts |= {
        301: texts[1],
        302: f"{texts[2]} extra",
        303: f"{generate_text(rng, 100)}|{texts[3][:300]}|",
        304: None,
    }
    docs_df = documents(
        spark,
        [(n, text, "xx", f"source{n % 4}") for n, text in texts.items()],
        "lang",
        "source",
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = table(
        spark,
        [(n, int(n % 7 == 0)) for n in range(140)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, input_df, folder):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(collect_sorted_tuples(input_df, "doc_id", "text"))
            return stage(spark, input_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    _, non_toxic, doc_deduped, passage_deduped = map(dict, stage_inputs[:4])
    assert non_toxic == {
        n: text for n, text in texts.items() if "wyrx" not in (text or "")
    }
    assert non_toxic.keys() - doc_deduped.keys() == {301, 302}
    assert passage_deduped == {
        **doc_deduped,
        303: texts[303].replace(texts[3][:300], ""),
    }
    word_counts = [
        sum(len((text or "").split()) for _, text in rows) for rows in stage_inputs[3:]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01) and set(
        stage_inputs[4]
    ) <= set(stage_inputs[3])
    assert Counter(
        chunk["doc_id"] for chunk in chunks if chunk["start"] == 0
    ) == Counter(n for n, _ in stage_inputs[4])
