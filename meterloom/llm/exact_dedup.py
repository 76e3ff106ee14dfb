"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut where its own bytes say so, which makes a passage fall into the same chunks wherever
it stands. Each chunk has a short identifier, and a text's recipe lists those of its chunks. Once
the identifiers are verified to stand for one chunk each, equal recipes mean equal texts.

No document is ever shuffled: a task passes on each of its different chunks once, for the
verification, and everything after that moves recipes of about a hundredth of the text's size.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    decode,
    encode,
    explode,
    inline,
    left,
    length,
    lit,
    min_by,
    nvl2,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    unhex,
)

from meterloom.functions.evaluation import bound
from meterloom.llm.corpus import (
    ASCII_WHITESPACE,
    ROW_KEY,
    ROW_NO,
    apply_keep_decisions,
    ledger,
    text_or_empty,
)
from meterloom.operators.keys import attach, sort_key

_DIGEST_BYTES = 32
# In this encoding each byte is one character, so a pattern treats all scripts alike.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingSettings:
    """How texts are cut and their chunks named.

    Attributes:
        min_bytes: How far a chunk runs before an anchor may begin.
        max_bytes: Where a chunk ends if no anchor turns up.
        anchor_bytes: An anchor is a run of so many bytes, each from its own quarter of the byte
            values. One turns up about every ``4 ** anchor_bytes`` bytes, and ends a chunk.
        id_bytes: The leading bytes of a chunk's SHA-256 that serve as its identifier.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    anchor_bytes: int = 5
    id_bytes: int = 12

    def chunks(self, text: Column) -> Column:
        """The chunks of a text, as an array of binaries."""
        anchor = "".join(map(_anchor_byte_class, range(self.anchor_bytes)))
        lead = f".{{{self.min_bytes},{self.max_bytes - self.anchor_bytes}}}?"
        pattern = f"(?s){lead}{anchor}|.{{1,{self.max_bytes}}}"
        found = regexp_extract_all(
            decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), lit(pattern), 0
        )
        return transform(found, lambda chunk: encode(chunk, _SINGLE_BYTE_CHARSET))

    def identifier(self, chunk: Column) -> Column:
        """The identifier of a chunk."""
        return unhex(left(sha2(chunk, 256), lit(2 * self.id_bytes)))

    def recipe(self, text: Column) -> Column:
        """The identifiers of a text's chunks, in order."""
        return transform(self.chunks(text), lambda chunk: self.identifier(chunk))


def normalised_text() -> Column:
    """The ``text`` column without any ASCII white space."""
    text = text_or_empty()
    for blank in ASCII_WHITESPACE:
        text = F.replace(text, lit(blank))
    return text


def build_chunk_store(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Each different ``chunk`` of the normalised texts, with its ``chunk_id``."""
    chunks = docs.select(
        explode(chunking.chunks(normalised_text())).alias("chunk")
    ).distinct()
    return chunks.select(chunking.identifier(col("chunk")).alias("chunk_id"), "chunk")


def resolve_chunk_id_collisions(
    docs: DataFrame, chunking: ChunkingSettings
) -> ChunkingSettings:
    """The chunking, with identifiers widened until no two chunks of the corpus share one."""
    while (
        not build_chunk_store(docs, chunking)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if chunking.id_bytes >= _DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256")
        chunking = replace(chunking, id_bytes=min(2 * chunking.id_bytes, _DIGEST_BYTES))
    return chunking


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Group the documents whose texts are equal but for ASCII white space.

    Of each group the row with the longest original text stays, then that with the least
    ``doc_id``, nulls last. Exactly one stays even among repeated rows. Null, empty and blank
    texts form one group, and a very long text merely has a longer recipe. Other columns only
    break remaining ties, and an empty table gives no rows.

    Returns:
        For each row: ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept``,
        the normalised text's ``text_sha256`` and ``recipe``, and ``row_key``.
    """
    chunking = resolve_chunk_id_collisions(docs, chunking)

    def described(text: Column) -> Column:
        digest = sha2(text, 256).alias("text_sha256")
        return struct(chunking.recipe(text).alias("recipe"), digest)

    entries = ledger(
        docs,
        "doc_id",
        length(text_or_empty()).alias("length"),
        inline(array(bound(normalised_text(), described))),
    )
    precedence = sort_key(-col("length"), "doc_id", ROW_KEY, ROW_NO)
    groups = entries.groupBy("recipe").agg(
        min_by(struct("doc_id", ROW_NO), precedence).alias("keeper"),
        count("*").alias("group_size"),
    )
    # Most texts have no copy and so need no facts about their group.
    return attach(entries, groups.filter("group_size > 1"), ["recipe"], "left").select(
        "doc_id",
        nvl2("keeper", "keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("keeper")[ROW_NO] == col(ROW_NO), lit(True)).alias("kept"),
        "text_sha256",
        "recipe",
        ROW_KEY,
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """The rows that ``find_copies`` keeps, with all their columns unchanged."""
    return apply_keep_decisions(docs, find_exact_duplicates(docs, chunking))


def _anchor_byte_class(position: int) -> str:
    """A character class of every fourth byte value, staggered so that vowels don't coincide."""
    members = (byte for byte in range(256) if (byte + byte // 4 + position) % 4 == 0)
    return "[" + "".join(rf"\x{byte:02x}" for byte in members) + "]"
