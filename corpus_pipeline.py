"""Convert raw documents to token IDs for training: filter, deduplicate, mix and encode.

Each stage takes the previous stage's output and the table directory. All stages except the last
preserve their input columns. Null text is treated as empty, long text is not truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.corpus import read_documents
from meterloom.llm.exact_dedup import drop_exact_duplicates
from meterloom.llm.jaccard_join import drop_near_duplicates
from meterloom.llm.labelled import read_training_labels
from meterloom.llm.mixing import plan_mix
from meterloom.llm.presets import (
    assign_round_robin_weights,
    piece_digests,
    piece_model_file,
)
from meterloom.llm.quality import filter_by_quality_score, fit_quality
from meterloom.llm.sentence_pieces import round_trip
from meterloom.sinks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Duplicates get the same result."""
    return filter_by_quality_score(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicate texts, choosing the lowest ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, dropping documents with no words."""
    return plan_mix(docs, assign_round_robin_weights(docs)).rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ``ids``, with digests of the IDs and the decoded text."""
    return round_trip(docs, piece_model_file()).select(
        "doc_id", *piece_digests(), "source", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
