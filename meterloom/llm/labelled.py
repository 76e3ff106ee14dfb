"""Load training labels and draw size-limited samples of labelled texts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, crc32

from meterloom.llm.corpus import sample_at_most
from meterloom.llm.tasks import sanitized_text
from meterloom.sinks.scratch import materialize

_NUM_FOLDS = 5


@dataclass(frozen=True)
class TrainingExamples:
    """Rows of ``text`` and ``label``, plus the smoothed positive rate before sampling."""

    rows: DataFrame
    base_rate: float


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Null IDs are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    return fold.eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding held-out rows."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> TrainingExamples:
    """Sample the texts of up to ``max_labels`` labelled IDs, capping each class at half that limit.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. The sample is drawn
    from the labels and broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
    )
    valid_labels = materialize(valid_labels.drop("most"), "labels")
    negatives, positives = (
        sample_at_most(
            valid_labels.filter(col("label") == label), max_labels // 2, "doc_id"
        )
        for label in (0, 1)
    )
    sampled_labels = materialize(negatives.union(positives), "labels")
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    base_rate = valid_labels.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    return TrainingExamples(examples.drop("doc_id"), base_rate)
