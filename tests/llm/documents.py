"""Small synthetic corpora for tests."""

import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

_WORD_RNG = Random(0)
WORDS = [
    "".join(_WORD_RNG.choices(string.ascii_lowercase, k=2 + n % 7)) for n in range(600)
]

# Fragments that trigger token boundary edge cases when concatenated.
EDGE_CASE_FRAGMENTS = [
    *"'strevldm  \n\t\r1é!日😀▁\0\x1c\x85\xa0　�́",
    *("the", "<|endoftext|>", "<s>", "</s>", "<0x41>", "\U0010ffff"),
]


def prose(seed: int, words: int = 60) -> str:
    """Generate random text in ten-word sentences."""
    sampled_words = Random(seed).choices(WORDS, k=words)
    return " ".join(
        " ".join(sampled_words[i : i + 10]).capitalize() + "."
        for i in range(0, words, 10)
    )


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short random mixes of edge-case fragments, plus long unbroken strings."""
    rng = Random(1)
    short_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]
    long_word = "".join(rng.choices("abcdefgh", k=5000))
    return [
        *short_texts,
        "a" * 10_001,
        " " * 3000 + "x",
        "-" * 7001,
        "ab" * 999,
        "'" * 600,
        long_word,
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, blank and long texts, ties, and duplicate IDs and rows."""
    return [
        *((doc_id, prose(doc_id), f"s{doc_id % 3}") for doc_id in range(30)),
        *(
            (30, None, "s0"),
            (31, "", None),
            (32, " \n\t", "s1"),
            (33, "one", "empty soon"),
        ),
        *((None, prose(1), "s1"), (None, prose(99), None), (None, None, None)),
        *[(34, prose(34), "s2")] * 3,
        *((35, prose(2).replace(" ", "\n"), "s0"), (5, prose(98), "s2")),
        (36, prose(36, 200_000), "s0"),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples or plain texts, which get sequential IDs."""
    return spark.createDataFrame(_table(rows)).repartition(3)


def write_corpus(corpus_dir: Path, rows: Iterable, labels: Iterable[tuple] = ()) -> str:
    """Write ``documents`` and ``labels`` as Parquet."""
    pq.write_table(_table(rows), corpus_dir / "documents.parquet")
    label_rows = [dict(zip(LABELS_SCHEMA.names, row, strict=True)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def area_under_curve(scores, labels) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as 0.5."""
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return ((positive > negative).mean() + (positive >= negative).mean()) / 2


def _table(rows: Iterable[tuple | str | None]) -> pa.Table:
    records = (
        row if isinstance(row, tuple) else (n, row, "web") for n, row in enumerate(rows)
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, r, strict=True)) for r in records],
        DOCUMENTS_SCHEMA,
    )
