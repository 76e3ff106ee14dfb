"""Shared defaults and helpers for the queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, get, lit, sha2, size

from meterloom.operators.series import SUM, RunningAggregate, Series
from meterloom.sinks.scratch import materialize

CONTEXT_TOKENS = 512
NUM_SHARDS = 16
SOURCE_WEIGHTS = [1, 2, 3]


def byte_bpe_file(tokenizer_dir: str | None = None) -> Path:
    """Return the token-counting tokenizer's path. The directory defaults to ``TOKENIZER_DIR``."""
    return _resolve_tokenizer_dir(tokenizer_dir) / "byte_bpe_50k.json"


def piece_model_file(tokenizer_dir: str | None = None) -> Path:
    """Return the SentencePiece model's path. The directory defaults to ``TOKENIZER_DIR``."""
    return _resolve_tokenizer_dir(tokenizer_dir) / "piece_bpe_32k.model"


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, in code point order with nulls last."""
    sources = materialize(
        docs.select("source", lit(0).alias("corpus")).distinct(), "sources"
    )
    ranked = Series.of(sources, ["corpus"], ["source"]).with_running(
        rank=RunningAggregate(SUM, lit(1))
    )
    weight_index = ((col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.rows.select(
        "source", get(lit(SOURCE_WEIGHTS), weight_index).alias("weight")
    )


def piece_digests() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for comparing encodings."""
    ids_text = array_join(col("ids").cast("array<string>"), " ")
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _resolve_tokenizer_dir(tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return Path(tokenizer_dir)
