"""Document quality scoring with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from meterloom.llm.byte_network import ByteNetwork, NetworkSettings
from meterloom.llm.corpus import sample_at_most
from meterloom.llm.labelled import sample_examples
from meterloom.llm.tasks import annotate, kernel_column
from meterloom.sinks.scratch import materialize

MIN_QUALITY = 0.3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_texts: int = 8000,
    max_bytes: int = 32 << 20,
) -> ByteNetwork:
    """Train a text-only quality classifier on a bounded random sample of labelled documents.

    If the sample lacks either class, the model predicts the base rate of the labels for every
    text, or 0.5 if there are no labels.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        labels: Labels with ``doc_id`` and ``label`` columns (1 for high quality, 0 for low).
        max_texts: Maximum number of texts in the sample. Duplicates count once.
        max_bytes: Maximum sample size in bytes. Texts larger than a quarter of this limit are
            skipped, not truncated.
    """
    examples = sample_examples(docs, labels, max_texts)
    metadata_cols = {"digest": xxhash64("text", "label"), "size": octet_length("text")}
    candidates = materialize(examples.rows.withColumns(metadata_cols), "examples")
    # Sample on metadata only, so that no task holds more text than the byte limit.
    sizes = candidates.select(*metadata_cols).filter(col("size") <= max_bytes // 4)
    within_budget = F.sum("size").over(Window.orderBy("digest")) <= max_bytes
    selected = (
        sample_at_most(sizes, max_texts, "digest")
        .withColumn("fits", within_budget)
        .filter("fits")
    )
    sample = candidates.join(broadcast(selected), "digest", "left_semi").distinct()
    model = _fit_in_memory(sample, examples.base_rate, settings)
    pa.default_memory_pool().release_unused()
    return model


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based on its full text.

    Null and empty texts score 0, and identical texts get identical scores. An existing ``score``
    column is replaced and all others are preserved. Empty input produces empty output.
    """
    return annotate(docs, lambda texts: [model.probabilities(texts)], "score double")


def filter_by_quality_score(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    prediction = kernel_column(
        lambda texts: [model.probabilities(texts)], "score double"
    )
    return docs.filter(prediction["score"] >= min_score)


def _fit_in_memory(
    sample: DataFrame, base_rate: float, settings: NetworkSettings
) -> ByteNetwork:
    table = sample.toArrow().sort_by("digest")
    texts = table["text"].combine_chunks()
    labels = table["label"].to_numpy()
    return ByteNetwork.fit(texts, labels, base_rate, settings)
