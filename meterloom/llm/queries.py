"""Queries that run each operator with production settings on a dataset's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from meterloom.llm.corpus import read_documents, text_or_empty
from meterloom.llm.exact_dedup import find_exact_duplicates
from meterloom.llm.jaccard_join import find_similarity_clusters
from meterloom.llm.labelled import is_held_out, read_training_labels
from meterloom.llm.line_rules import clean_lines
from meterloom.llm.mixing import plan_mix
from meterloom.llm.pii import find_pii, fit_pii
from meterloom.llm.pii_patterns import PATTERN_ENTITY_TYPES
from meterloom.llm.presets import (
    CONTEXT_TOKENS,
    NUM_SHARDS,
    byte_bpe_file,
    assign_round_robin_weights,
    piece_digests,
    piece_model_file,
)
from meterloom.llm.quality import MIN_QUALITY, fit_quality, score_quality
from meterloom.llm.sentence_pieces import round_trip
from meterloom.llm.sharding import Topology, build_shard_manifest
from meterloom.llm.token_counts import count_tokens
from meterloom.llm.toxicity import MIN_TOXICITY, fit_toxicity, score_toxicity


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(_load_documents(spark, sf_dir), byte_bpe_file()).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a corpus-sized weighted mix."""
    docs = _load_documents(spark, sf_dir, "source")
    report = plan_mix(docs, assign_round_robin_weights(docs)).report()
    return report.select("doc_id", "size", "source_size", "target", "taken")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is retained after line filtering."""
    return clean_lines(_load_documents(spark, sf_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        *(
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "lost_chars",
        ),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    duplicates = find_exact_duplicates(_load_documents(spark, sf_dir))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _load_documents(spark, sf_dir)
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    encoded = round_trip(_load_documents(spark, sf_dir), piece_model_file())
    return encoded.select("doc_id", *piece_digests())


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    manifest = build_shard_manifest(
        _load_documents(spark, sf_dir),
        Topology.regular(NUM_SHARDS),
        (_text_bytes() + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return manifest.select(
        *("doc_id", "size", "text_crc32"),
        lit("key").alias("law"),
        *("shard", "slot"),
        Topology.regular(NUM_SHARDS + 1).shard_of("doc_id").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return find_similarity_clusters(_load_documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _load_documents(spark, sf_dir)
    model = fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(score_quality(docs, model), MIN_QUALITY)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""
    docs = _load_documents(spark, sf_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(docs, fit_pii(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_ENTITY_TYPES),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _load_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text", *extra_cols)


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long")
