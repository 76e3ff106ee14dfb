"""Helpers for reading documents and filtering them without shuffling their text."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from meterloom.functions.evaluation import with_optimizer_barrier
from meterloom.sinks.scratch import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Hash of the entire row, shared only by exact duplicates.
ROW_KEY = "row_key"
# Unique row ID in a ledger. It depends on file layout, so use it only to order exact duplicates.
ROW_NO = "row_no"

# Maximum number of row keys to broadcast (about 60 MB).
_BROADCAST_KEYS = 1_000_000
# Size of the prefilter bitmap in 64-bit words (a few MB when broadcast).
_FILTER_WORDS = 1 << 17


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(docs: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, used as the join key between decisions and rows."""
    metadata_columns = (
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    )
    metadata_json = to_json(
        struct(col("text").isNull(), *metadata_columns), {"timeZone": "UTC"}
    )
    return unhex(left(sha2(concat(metadata_json, text_or_empty()), 256), lit(32)))


def ledger(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize a narrow scratch table with each document's row key, row ID and ``columns``."""
    indexed = docs.select(
        row_key(docs).alias(ROW_KEY),
        monotonically_increasing_id().alias(ROW_NO),
        *columns,
    )
    return materialize(indexed, "ledger")


def sample_at_most(rows: DataFrame, limit: int, sample_key: Column | str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, based on the hash of ``sample_key``.

    Rows are prefiltered by a hash threshold so that tasks don't each emit ``limit`` rows.
    """
    normalized_hash = xxhash64(sample_key).bitwiseAND((1 << 52) - 1) / (1 << 52)
    fraction = (2 * limit + 100) / max(1, rows.count())
    return (
        rows.filter(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash, *rows.columns)
        .limit(limit)
    )


def filter_by_row_keys(
    docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``row_key`` is in a materialized table, or drop them with ``left_anti``.

    The keys are counted and, if few enough, broadcast to avoid shuffling the text.
    Otherwise a regular join is used, and adaptive query execution handles skew from duplicates.
    """
    join_key = temp_column_name()
    lookup = keys.select(col(ROW_KEY).alias(join_key))
    if lookup.count() <= _BROADCAST_KEYS:
        lookup = broadcast(lookup)
    return docs.join(lookup, row_key(docs).eqNullSafe(col(join_key)), how)


def prefilter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``row_key`` and ``text`` for all documents in ``keys``, with possible false positives.

    This Bloom-style filter removes most text ahead of a join on the key. Only a bounded-size bitmap
    of key hashes is broadcast, so more keys just raise the false positive rate.
    """
    key_hash = xxhash64(ROW_KEY)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    keyed_docs = docs.select(with_optimizer_barrier(**{ROW_KEY: row_key(docs)}), "text")
    return keyed_docs.join(broadcast(bitmap), is_set).select(ROW_KEY, "text")


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using a ``row_key`` and ``kept`` decision for each.

    Exact duplicates with mixed decisions are reduced to a single row.
    """
    decisions_by_key = decisions.groupBy(ROW_KEY).agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    affected_keys = materialize(decisions_by_key.filter(~col("all_stay")), "dropped")
    unaffected_docs = filter_by_row_keys(docs, affected_keys, "left_anti")
    dedup_keys = affected_keys.filter("one_stays")
    if dedup_keys.isEmpty():
        return unaffected_docs
    key_column = temp_column_name()
    duplicates = filter_by_row_keys(docs, dedup_keys).withColumn(
        key_column, row_key(docs)
    )
    return unaffected_docs.union(
        duplicates.dropDuplicates([key_column]).drop(key_column)
    )
