"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. All documents with the same word sequence are collapsed into one node.
2. Nodes are shuffled by band hash. Buckets with identical members are deduplicated.
3. The texts in each bucket are grouped and compared on their full n-gram sets. Skewed buckets
   are split into blocks, with one unit of work per block pair, so no bucket is truncated.
4. The resulting edges are merged into connected components.

There are no false positives. A pair exactly at the threshold is missed with probability
``1 - recall``, and more similar pairs are missed far less often.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterloom.llm.corpus import (
    ROW_KEY,
    ROW_NO,
    apply_keep_decisions,
    ledger,
    prefilter_by_row_keys,
)
from meterloom.llm.minhash import SKETCH_SCHEMA, Banding, sketch
from meterloom.llm.tasks import kernel_column, sanitized_text
from meterloom.llm.tiles import TILE_SCHEMA, verify_tile
from meterloom.operators.graph import connected_components
from meterloom.operators.keys import attach, sort_key
from meterloom.sinks.scratch import materialize


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and partitioning settings for the join.

    Attributes:
        ngram_words: Words per n-gram. A shorter text yields a single n-gram of all its words.
        similarity: Minimum Jaccard similarity for two texts to match.
        recall: Probability of finding a pair exactly at the similarity threshold.
        max_hashes: Maximum signature length allowed to reach the target recall.
        block_rows: Target number of texts per block of a bucket.
        block_bytes: Target block size in bytes. Neither block limit affects the result.
    """

    ngram_words: int = 5
    similarity: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.similarity, self.recall, self.max_hashes)


def find_similarity_clusters(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    A cluster is a connected component of the similarity graph, identified by its lowest non-null
    ``doc_id``. ``n_links`` counts the other rows at or above the threshold, including duplicate
    texts and rows. Null, empty and blank texts are duplicates of each other, and long texts are
    compared in full. Other columns are ignored. Empty input returns no rows.

    Counting links requires comparing all distinct texts in a bucket. ``drop_near_duplicates``
    needs only the clusters, and finds them in roughly linear time even with many near-duplicates.
    """
    search = _SimilaritySearch(docs, settings)
    matches = search.verify(search.seats, sequence(lit(0), col("blocks") - 1))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = search.with_keepers(_find_components(matches)).join(
        link_counts, "node", "left"
    )
    cluster_info = nodes.select(
        "wording",
        col("keeper.doc_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return attach(search.entries, cluster_info, ["wording"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each similarity cluster.

    Clusters are defined as in ``find_similarity_clusters``. All columns are preserved, and exactly
    one row is kept even among fully identical rows.
    """
    search = _SimilaritySearch(docs, settings)
    block = col("block")
    adjacent_blocks = sequence(
        greatest(block - 1, lit(0)), least(block + 1, col("blocks") - 1)
    )
    matches = search.verify(search.seats, adjacent_blocks)
    components = _find_components(matches)
    skewed_assignments = search.seats.filter("blocks > 2")
    if not skewed_assignments.isEmpty():
        extra_matches = search.verify(
            _reassign_skewed_buckets(skewed_assignments, components), col("partners")
        )
        components = _find_components(matches.union(extra_matches))
    representatives = search.with_keepers(components).select("wording", "keeper")
    is_kept = col(ROW_NO) == col("keeper")[ROW_NO]
    return apply_keep_decisions(
        docs,
        attach(search.entries, representatives, ["wording"]).withColumn(
            "kept", is_kept
        ),
    )


class _SimilaritySearch:
    """Materialized intermediate tables for a similarity join.

    Attributes:
        entries: Per-row metadata, including ``wording``, the key of the row's word sequence.
        nodes: One row per ``wording``, with its row count (``copies``) and ``first`` row.
        seats: Bucket assignments. One row per ``node`` and shared ``bucket``, with the node's
            ``block`` index and the bucket's number of ``blocks``.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings) -> None:
        self._docs, self._settings = docs, settings
        kernel = partial(sketch, settings.ngram_words, settings.banding)
        sketch_columns = inline(array(kernel_column(kernel, SKETCH_SCHEMA)))
        self.entries = ledger(
            docs, "doc_id", octet_length("text").alias("bytes"), sketch_columns
        )
        nodes = self.entries.groupBy("wording").agg(
            min_by(struct("doc_id", ROW_KEY, ROW_NO), _dedup_sort_key()).alias("first"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            any_value("bands").alias("bands"),
        )
        self.nodes = materialize(
            nodes.withColumn("node", col("first")[ROW_NO]), "nodes"
        )
        self.seats = materialize(self._seats(), "seats")

    def verify(self, assignments: DataFrame, partners: Column) -> DataFrame:
        """Compare each assigned node's text with those in the ``partners`` blocks of its bucket."""
        ngram_size = self._settings.ngram_words
        threshold = Fraction(str(self._settings.similarity))

        def verify_group(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            return verify_tile(tile, key[1] == key[2], ngram_size, threshold)

        # A node has at most one assignment per band.
        assignment = struct("bucket", "band", "block", partners.alias("partners"))
        assignments_by_node = assignments.groupBy("node").agg(
            collect_list(assignment).alias("seats")
        )
        nodes = self.nodes.select("node", "copies", "bands", f"first.{ROW_KEY}")
        candidates = materialize(
            nodes.hint("merge").join(assignments_by_node, "node"), "candidates"
        )
        texts = prefilter_by_row_keys(self._docs, candidates).select(
            ROW_KEY, sanitized_text().alias("text")
        )
        tile_rows = (
            texts.dropDuplicates([ROW_KEY])
            .join(candidates.hint("merge"), ROW_KEY)
            .select("node", "copies", "bands", "text", inline("seats"))
            .withColumn("partner", explode("partners"))
            .select(
                *("bucket", "node", "block", "copies", "text"),
                least("block", "partner").alias("low"),
                greatest("block", "partner").alias("high"),
                F.slice("bands", 1, col("band")).alias("earlier"),
            )
        )
        tiles = tile_rows.groupBy("bucket", "low", "high")
        return materialize(tiles.applyInArrow(verify_group, TILE_SCHEMA), "links")

    def with_keepers(self, components: DataFrame) -> DataFrame:
        """Return the nodes with a ``keeper`` column holding the first row of their cluster."""
        members = self.nodes.select("node", "first.*").join(components, "node")
        representatives = members.groupBy("component").agg(
            min_by(struct("doc_id", ROW_KEY, ROW_NO), _dedup_sort_key()).alias("keeper")
        )
        node_representatives = attach(
            components, representatives, ["component"]
        ).select("node", "keeper")
        joined = self.nodes.join(node_representatives, "node", "left")
        return joined.withColumn("keeper", coalesce("keeper", "first"))

    def _seats(self) -> DataFrame:
        members = self.nodes.select(
            "node", "bytes", posexplode("bands").alias("band", "bucket")
        )
        blocks_needed = greatest(
            count("*") / self._settings.block_rows,
            F.sum("bytes") / self._settings.block_bytes,
        )
        buckets = members.groupBy("band", "bucket").agg(
            count("*").alias("members"),
            bit_xor(xxhash64("node")).alias("line_up"),
            # Without a cap, very long texts would be replicated to more blocks than there are texts.
            ceil(least(blocks_needed, count("*") / 2)).cast("int").alias("blocks"),
        )
        distinct_buckets = (
            buckets.filter("members > 1")
            .groupBy("members", "line_up", "blocks")
            .agg(F.min("band").alias("band"), min_by("bucket", "band").alias("bucket"))
        )
        block = pmod(F.hash("node", "band"), "blocks").alias("block")
        # Force a sort-merge join. Spark estimates arrays at one element and ignores the explode,
        # so it would treat `members` as a small table and broadcast one row per text and band.
        assignments = attach(
            members, distinct_buckets.hint("merge"), ["band", "bucket"]
        )
        return assignments.select("node", "band", "bucket", "blocks", block)


def _dedup_sort_key() -> Column:
    return sort_key("doc_id", ROW_KEY, ROW_NO)


def _find_components(matches: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every matched ``node``."""
    non_roots = connected_components(
        matches.select(col("node").alias("a"), col("root").alias("b"))
    )
    return non_roots.union(
        non_roots.select(col("component").alias("node"), "component").distinct()
    )


def _reassign_skewed_buckets(
    assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Reassign blocks to skip comparisons within each skewed bucket's largest component.

    Nodes outside that component get the first blocks, and only tiles that include one of those
    blocks still need verification.
    """
    members = assignments.join(components, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    outer_blocks_needed = ceil(
        F.max("blocks") * (1 - F.max("count") / F.sum("count"))
    ).cast("int")
    largest = max_by("component", struct("count", "component"))
    sizes = members.groupBy("bucket", "blocks", "component").count()
    main_components = sizes.groupBy("bucket").agg(
        largest.alias("main"), outer_blocks_needed.alias("outer")
    )
    is_in_main = col("component") == col("main")
    n_outer_blocks = col("outer")
    block = when(is_in_main, n_outer_blocks + col("block")).otherwise(
        col("block") % n_outer_blocks
    )
    n_partners = when(is_in_main, n_outer_blocks).otherwise(
        n_outer_blocks + col("blocks")
    )
    return attach(
        members, main_components.filter(n_outer_blocks > 0), ["bucket"]
    ).withColumns({"block": block, "partners": sequence(lit(0), n_partners - 1)})
