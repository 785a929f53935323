"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from feeproof.llm import (
    html_extraction,
    jaccard_join,
    language_model,
    mixing,
    packing,
    quality_rules,
    sharding,
    suffix_dedup,
    toxicity,
)
from feeproof.llm.documents import in_fold, null_as_empty, read_table
from feeproof.sources.scratch import new_scratch_path, spool

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# The document fold held out from training for each model.
LANGUAGE_MODEL_HOLDOUT = 1
TOXICITY_HOLDOUT = 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate an earlier document, and hash the remainder."""
    return suffix_dedup.mark_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size. `slot` is its position within the shard."""
    docs = sharding.with_size_and_hash(read_table(spark, data_dir, "documents"))
    doc_stats = spool(
        docs.select(
            "doc_id", "size", "text_hash", crc32(null_as_empty()).alias("text_crc32")
        ),
        "sizes",
    )
    slot_map_dir = new_scratch_path(spark, "slot-maps")
    sharding.plan_shards(doc_stats, SHARDS).save(spark, slot_map_dir)
    return sharding.assign_shards(
        doc_stats, sharding.SlotMap.load(spark, slot_map_dir)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality measures and apply rules calibrated to reject at most 5% of good documents per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    measure_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.evaluate_quality(docs, labels)
    return results.select(
        "doc_id", *measure_cols, "base_failed", "kept", "failed_rules"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(LANGUAGE_MODEL_HOLDOUT)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture 1.5x the corpus size, capped at two epochs per source."""
    counts = standard_mixture(read_table(spark, data_dir, "documents")).counts()
    return counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token ids."""
    return standard_packing(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_from_labels(
        *(df.filter(~in_fold(TOXICITY_HOLDOUT)) for df in (docs, labels))
    )
    scored = toxicity.score(docs, model)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def standard_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build the source mixture for `docs` with production settings."""
    return mixing.Mixture(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RATIO, MAX_EPOCHS
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with production settings. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    position_cols = ("doc_tokens", "sequence_id", "offset", "doc_offset")
    chunks = packing.pack_documents(docs, tokenizer_path, END_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *position_cols,
        "ids",
    )
