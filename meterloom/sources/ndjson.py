"""Uploads from ``raw/readings/*.ndjson``, each with the file and line that it came from."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    replace,
    size,
    split,
    substring_index,
    unhex,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from meterloom import schemas
from meterloom.functions.evaluation import bound, with_optimizer_barrier
from meterloom.functions.json_values import decode_json_fields, parse_json_object
from meterloom.operators.keys import semi_join
from meterloom.schemas import LINEAGE_COLUMNS
from meterloom.sinks import files
from meterloom.sinks.scratch import materialize

UPLOAD_FOLDER = "raw/readings"

_SPLIT_KEY = ("source_file", "_split_start")
# Spark skips files whose names start with one of these characters.
_HIDDEN_FILE_PREFIXES = "_."
_BYTE_ORDER_MARK = "\ufeff"
_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


@dataclass(frozen=True)
class UploadFiles:
    """A snapshot of the upload file listing, excluding files that arrive later.

    Attributes:
        names: File paths relative to the data directory, including empty files.
    """

    names: tuple[str, ...]
    _listings: list["_Listing"]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "UploadFiles":
        """List the ``*.ndjson`` files directly under ``raw/readings``, including hidden files."""
        folder = f"{data_dir}/{UPLOAD_FOLDER}"
        depth = (
            files.resolve_hadoop_path(spark, folder)[1].toUri().getPath().count("/") + 1
        )
        listing = _Listing.of(spark, [folder])
        paths = [urlsplit(uri).path for uri in listing.files.inputFiles()]
        visible = [
            unquote(path.rpartition("/")[2])
            for path in paths
            if path.count("/") == depth
        ]
        hidden = files.glob_file_names(spark, f"{folder}/[{_HIDDEN_FILE_PREFIXES}]*")
        ndjson_names = [
            name for name in (*visible, *hidden) if name.endswith(".ndjson")
        ]
        names = sorted(f"{UPLOAD_FOLDER}/{name}" for name in ndjson_names)
        if len(visible) == len(paths) == len(ndjson_names):
            return cls(tuple(names), [listing])
        return cls.named(spark, data_dir, names)

    @classmethod
    def named(
        cls, spark: SparkSession, data_dir: str, names: Sequence[str]
    ) -> "UploadFiles":
        """Create a listing from explicit file paths relative to the data directory."""
        hidden = {
            name
            for name in names
            if name.rpartition("/")[2][0] in _HIDDEN_FILE_PREFIXES
        }
        visible = [
            f"{data_dir}/{n.translate(_GLOB_ESCAPES)}" for n in names if n not in hidden
        ]
        listings = [_Listing.of(spark, visible)]
        if hidden:
            listings.append(
                _Listing.under_aliases(spark, [f"{data_dir}/{n}" for n in hidden])
            )
        return cls(tuple(names), listings)

    def lines(self, whole_file_bytes: int = 16 * 2**20) -> DataFrame:
        """Return source_file, 0-based line_number and line_text for every line, including blanks.

        Spark's text reader does not expose line numbers. Files up to ``whole_file_bytes`` are read
        whole and split into lines. Larger files are read in parallel, which needs a second pass.
        Both paths return the same rows and preserve a byte-order mark as part of its line.
        """
        line_dfs = (listing.lines(whole_file_bytes) for listing in self._listings)
        return reduce(DataFrame.unionByName, line_dfs)

    def batches(
        self, schema: StructType = schemas.BATCH, strict: bool = True
    ) -> DataFrame:
        """Parse one batch per line, using ``parse_batches`` if strict, else ``decode_batches``."""
        return (parse_batches if strict else decode_batches)(self.lines(), schema)


def parse_batches(lines: DataFrame, schema: StructType = schemas.BATCH) -> DataFrame:
    """Parse lines into batches, failing the job on any blank or malformed line.

    The error reports the file and line. Fields outside the schema are ignored, and measurements
    may be NaN.
    """
    line = col("line_text")
    # As in parse_json_object, append the line's hash as a sentinel to detect trailing content.
    sentinel = xxhash64(line)
    pair_json = concat(
        lit("["), line, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    pair_type = ArrayType(schemas.build_schema(schema, _seal=schemas.LONG))
    wrapper_schema = schemas.build_schema(pair=pair_type, _malformed=schemas.STRING)
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_malformed"}
    parsed = from_json(
        concat(lit('{"pair":'), pair_json, lit("}")), wrapper_schema, options
    )
    error_message = format_string("malformed batch in %s at line %d", *LINEAGE_COLUMNS)

    def extract_batch(result: Column) -> Column:
        batch = get(result.pair, 0)
        trailer = get(result.pair, 1)
        is_valid = (
            result["_malformed"].isNull()
            & batch.isNotNull()
            & (trailer["_seal"] == sentinel)
        )
        return when(is_valid, batch).otherwise(raise_error(error_message))

    batches = lines.select(
        inline(array(bound(parsed, extract_batch))), *LINEAGE_COLUMNS
    )
    return batches.drop("_seal")


def decode_batches(lines: DataFrame, schema: StructType = schemas.BATCH) -> DataFrame:
    """Decode lines permissively, without failing on malformed input.

    ``parsed`` is true if the line is exactly one standard JSON object. Schema fields that are
    missing or have the wrong JSON type are null.
    """
    members = col("members")
    return with_json_members(lines).select(
        *decode_json_fields(members, schema),
        *LINEAGE_COLUMNS,
        members.isNotNull().alias("parsed"),
    )


def with_json_members(lines: DataFrame) -> DataFrame:
    """Add a ``members`` column of parsed fields, null unless the line is a single JSON object.

    Duplicate keys resolve to the last value. This needs a session option, which this call enables.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines.select(
        "*", with_optimizer_barrier(members=parse_json_object(col("line_text")))
    )


@dataclass(frozen=True)
class _Listing:
    """A file listing and the reader options Spark needs to resolve its paths."""

    files: DataFrame
    paths: list[str]
    aliases: dict[str, str]

    @classmethod
    def of(cls, spark: SparkSession, paths: list[str], **aliases: str) -> "_Listing":
        return cls(_scan(spark, paths, "binaryFile", aliases), paths, aliases)

    @classmethod
    def under_aliases(cls, spark: SparkSession, paths: list[str]) -> "_Listing":
        """Mount files in a Hadoop ViewFs under hex-encoded names.

        The mount table exists only in the reader options, so executors read the files in place.
        """
        view, links = f"uploads{uuid.uuid4().hex}", {}
        for path in paths:
            alias = f"/{path.rpartition('/')[2].encode().hex()}.ndjson"
            links[alias] = files.resolve_hadoop_path(spark, path)[1].toUri().toString()
        aliases = {
            f"fs.viewfs.mounttable.{view}.link.{alias}": uri
            for alias, uri in links.items()
        }
        return cls.of(
            spark, [f"viewfs://{view}{alias}" for alias in sorted(links)], **aliases
        )

    def lines(self, whole_file_bytes: int) -> DataFrame:
        # The text reader returns no rows for a file containing only a byte-order mark.
        size_threshold = max(whole_file_bytes, len(_BYTE_ORDER_MARK.encode()))
        is_small = col("_metadata.file_size") <= size_threshold
        source_file = self._source_file()
        lines = _split_into_lines(self.files.filter(is_small), source_file)
        large_files = self.files.filter(~is_small).select(source_file)
        if not large_files.isEmpty():
            text_df = _scan(
                lines.sparkSession, self.paths, "text", self.aliases
            ).filter(~is_small)
            # The text scan lists files again and may find new ones, so filter to the snapshot.
            listed_files = materialize(large_files, "large-files")
            lines = lines.unionByName(
                semi_join(
                    _number_lines_by_split(text_df, source_file),
                    listed_files,
                    listed_files.columns,
                )
            )
        return lines.withColumn("line_number", col("line_number").cast("long"))

    def _source_file(self) -> Column:
        name = col("_metadata.file_name")
        if self.aliases:
            name = unhex(substring_index(name, ".", 1)).cast("string")
        else:
            # Spark percent-encodes file names but not plus signs, which would decode to spaces.
            name = url_decode(replace(name, lit("+"), lit("%2B")))
        return concat(lit(f"{UPLOAD_FOLDER}/"), name).alias("source_file")


def _scan(
    spark: SparkSession, paths: list[str], file_format: str, aliases: dict[str, str]
) -> DataFrame:
    # recursiveFileLookup disables partition discovery, so subdirectories cannot add columns.
    options = {
        "pathGlobFilter": "*.ndjson",
        "recursiveFileLookup": True,
        "lineSep": "\n",
    }
    return spark.read.format(file_format).options(**options, **aliases).load(paths)


def _split_into_lines(whole_files: DataFrame, source_file: Column) -> DataFrame:
    text = col("content").cast("string")
    # A trailing newline terminates the last line and must not produce an extra empty one.
    trailing_newline = text.endswith("\n").cast("int")
    lines = bound(
        split(text, "\n"),
        lambda parts: F.slice(parts, 1, size(parts) - trailing_newline),
    )
    file_contents = whole_files.select(source_file, "content")
    return file_contents.select(
        "source_file", posexplode(lines).alias("line_number", "line_text")
    )


def _number_lines_by_split(lines: DataFrame, source_file: Column) -> DataFrame:
    """Number each line by its offset within its split plus the line count of preceding splits.

    The text reader strips a byte-order mark. That is the only case where the lines and their
    newlines total fewer bytes than the file size, so the mark can be detected and restored.
    """
    _pin_split_size(lines.sparkSession)
    scanned = lines.select(
        source_file,
        col("_metadata.file_block_start").alias("_split_start"),
        col("_metadata.file_size").alias("_file_bytes"),
        monotonically_increasing_id().alias("_serial"),
        "value",
    )
    file_window = Window.partitionBy("source_file")
    split_stats = (
        scanned.groupBy(*_SPLIT_KEY, "_file_bytes")
        .agg(
            F.min("_serial").alias("_first_serial"),
            count("*").alias("_lines"),
            F.sum(octet_length("value") + 1).alias("_bytes"),
        )
        .withColumns(
            {
                "_lines_to_end": F.sum("_lines").over(
                    file_window.orderBy("_split_start")
                ),
                "_has_mark": F.sum("_bytes").over(file_window) < col("_file_bytes"),
            }
        )
    )
    offset = col("_serial") - col("_first_serial")
    line_count = col("_lines")
    file_changed_error = raise_error(
        concat(lit("file changed while being read: "), "source_file")
    )
    line_number = col("_lines_to_end") - line_count + offset
    line_with_bom = when(
        col("_has_mark") & (line_number == 0), concat(lit(_BYTE_ORDER_MARK), "value")
    )
    return scanned.join(
        materialize(split_stats, "splits"), list(_SPLIT_KEY), "left"
    ).select(
        "source_file",
        when(offset.between(0, line_count - 1), line_number)
        .otherwise(file_changed_error)
        .alias("line_number"),
        line_with_bom.otherwise(col("value")).alias("line_text"),
    )


def _pin_split_size(spark: SparkSession) -> None:
    """Ensure both passes use the same file splits, even if the executor count changes."""
    option = "spark.sql.files.minPartitionNum"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, spark.sparkContext.defaultParallelism)
