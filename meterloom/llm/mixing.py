"""Mixes sources to target weights, in built-in functions only.

1. Each source gets a target in words: its weight's share of the budget, up to a number of epochs.
2. Its documents are put in a random order, and that order is repeated until the target is met.
3. This stream is cut into blocks of about equal size, which gives the source an exact quota.
4. A splitting tree deals the blocks of all sources to shards, and each shard shuffles its own.

All of this moves a few numbers per document. The texts are joined in last, and only if asked for.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterloom.llm.corpus import (
    ROW_KEY,
    ROW_NO,
    ledger,
    row_key,
    temp_column_name,
    word_count,
)
from meterloom.llm.ordering import (
    RANDOM_KEY,
    with_random_key,
    with_exclusive_prefix_sum,
)
from meterloom.llm.splitting_tree import assign_blocks_to_shards
from meterloom.operators.hot_keys import attach_salted, find_hot_keys
from meterloom.operators.keys import attach
from meterloom.sinks.scratch import materialize

# Sources that hash to the same urn are told apart by the permutation of its blocks, which leaves
# the distribution as it is. So a node of the tree stays small however many sources there are.
_URNS = 1024


@dataclass(frozen=True)
class MixSettings:
    """The size and layout of a mix.

    Attributes:
        budget: The words to take, as a multiple of the words in the corpus.
        max_epochs: How often a document may be taken.
        block_words: The size of a block. A document belongs to the block in which it begins.
        shard_words: How many words a shard should hold at most.
        min_shards: How many shards even a small mix has.
        seed: Picks one of the possible mixes.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 27
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    Attributes:
        documents: For each input row: ``doc_id``, ``source``, ``size``, ``source_size``, the
            source's ``target``, ``row_no`` and ``row_key``.
        placements: For each time that a row is taken: ``row_no``, ``row_key``, ``shard``, and
            ``slot``, its place in the shard from 0.
    """

    documents: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """``documents``, with the words ``taken`` from each over all shards."""
        times = self.placements.groupBy(ROW_NO).agg(count("*").alias("times"))
        taken = col("size") * coalesce("times", lit(0))
        return (
            self.documents.join(times, ROW_NO, "left")
            .withColumn("taken", taken)
            .drop("times")
        )

    def rows(self, docs: DataFrame, *layout: str) -> DataFrame:
        """The rows of the planned ``docs``, each as often as it is taken, shard by shard in order.

        ``layout`` may name ``shard`` and ``slot``, to have them added as columns.
        """
        key, shard, slot = (temp_column_name() for _ in range(3))
        places = self.placements.select(ROW_KEY, "shard", "slot").toDF(key, shard, slot)
        # One of a row's twins stands for all, or each would pair up with the others' places.
        texts = docs.withColumn(key, row_key(docs)).drop(*layout).dropDuplicates([key])
        if find_hot_keys(self.documents, [ROW_KEY]) is None:
            placed = texts.join(places, key)
        else:
            # Spreading a flood of twins over tasks costs the texts a second shuffle.
            packed = texts.select(key, struct("*").alias("row"))
            salted = attach_salted(materialize(places, "places"), packed, [key])
            placed = salted.select("row.*", shard, slot)
        wanted = {name: col({"shard": shard, "slot": slot}[name]) for name in layout}
        return placed.orderBy(shard, slot).withColumns(wanted).drop(key, shard, slot)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Decide how often each document is taken, and where it goes.

    Documents are taken whole, however long, so a source misses its target by at most half a
    document. Those without words, null texts included, are never taken. Null is a source like
    any other. Repeated rows count as separate documents, and other columns only enter a row's
    random draw. The same rows and seed give the same mix under any partitioning, and an empty
    table gives an empty one.

    Args:
        docs: Has ``doc_id``, ``text`` and ``source``.
        weights: One ``weight`` per ``source``. A source without one isn't taken.
    """
    entries = ledger(docs, "doc_id", "source", word_count().alias("size"))
    sizes = entries.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = attach(sizes, weights.select("source", "weight"), ["source"], "left")
    sources = _with_targets(
        materialize(weighed.fillna(0, ["weight"]), "sources"), settings
    )

    drawn = materialize(with_random_key(entries, settings.seed), "drawn")
    queued = materialize(
        with_exclusive_prefix_sum(drawn, "before", col("size"), "source"), "queued"
    )
    quotas = materialize(_with_quotas(sources, queued, settings.block_words), "quotas")
    documents = attach(queued, quotas, ["source"])

    blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    shards = math.ceil(blocks * settings.block_words / settings.shard_words)
    urns = quotas.groupBy("urn").agg(F.sum("blocks").alias("blocks"))
    dealt = assign_blocks_to_shards(
        urns, max(settings.min_shards, shards), settings.seed
    )
    shuffled = Window.partitionBy("shard").orderBy(
        xxhash64(RANDOM_KEY, "epoch"), ROW_KEY
    )
    placements = (
        _explode_epochs(documents, settings.block_words)
        # The planner sizes the dealt blocks by the few leaves that yield them, and would broadcast.
        .join(dealt.hint("merge"), ["urn", "block"]).select(
            ROW_NO, ROW_KEY, "shard", (row_number().over(shuffled) - 1).alias("slot")
        )
    )
    described = "doc_id", "source", "size", "source_size", "target", ROW_NO, ROW_KEY
    return MixPlan(documents.select(*described), placements)


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Raise the words per unit of weight until what capped sources can't take is shared out."""
    cap = (col("source_size") * settings.max_epochs).cast("double")
    level, capped = 0.0, None
    while True:
        is_capped = col("weight") * level >= cap
        totals = sources.agg(
            count_if(is_capped).alias("capped"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0.0)).alias("capped_words"),
            F.sum(when(~is_capped, col("weight").cast("double"))).alias("open_weight"),
        ).first()
        if totals.capped == capped or not totals.open_weight:
            return sources.withColumn("target", least(cap, col("weight") * level))
        open_words = settings.budget * totals.words - totals.capped_words
        level = max(level, open_words / totals.open_weight)
        capped = totals.capped


def _with_quotas(sources: DataFrame, queued: DataFrame, block_words: int) -> DataFrame:
    """Lay out each source's stream: whole epochs, the documents that fit then, and a closer.

    The closer is the one further document that brings the source nearest to its target, if any
    does. It is known by ``before``, the number of words queued ahead of it.
    """
    size, words = col("size"), col("source_size")
    epochs = coalesce(floor(try_divide("target", words)), lit(0))
    sources = sources.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * words}
    )
    queued = queued.filter(size > 0)

    fitting = attach(queued, sources, ["source"]).filter(
        col("before") + size <= col("rest")
    )
    fitted = fitting.groupBy("source").agg(F.sum(size).alias("fitted"))
    sources = attach(sources, fitted, ["source"], "left").fillna(0, ["fitted"])
    # Stored, or the next join would inherit this one's partitioning and couldn't split a source.
    sources = materialize(sources, "sources")

    gap = col("rest") - col("fitted")
    closers = (
        attach(queued, sources, ["source"])
        .filter((col("before") >= col("fitted")) & (size < 2 * gap))
        .groupBy("source")
        .agg(
            F.min(struct(F.abs(size - gap).alias("miss"), "before", "size")).alias(
                "closer"
            )
        )
    )
    length = col("epochs") * words + col("fitted") + coalesce("closer.size", lit(0))
    in_urn = Window.partitionBy("urn").orderBy("source")
    return (
        attach(sources, closers, ["source"], "left")
        .withColumn("urn", pmod(xxhash64("source"), lit(_URNS)))
        .withColumn("blocks", ceil(length / block_words))
        .withColumn("first_block", F.sum("blocks").over(in_urn) - col("blocks"))
    )


def _explode_epochs(documents: DataFrame, block_words: int) -> DataFrame:
    """A row for each ``epoch`` in which a document is taken, with its ``urn`` and ``block``."""
    before = col("before")
    fitted = col("fitted")
    epoch = col("epoch")
    in_last_epoch = (before < fitted) | before.eqNullSafe(col("closer.before"))
    times = col("epochs") + in_last_epoch.cast("long")
    ahead = when(epoch < col("epochs"), before).otherwise(least(before, fitted))
    block = col("first_block") + floor(
        (epoch * col("source_size") + ahead) / block_words
    )
    return (
        documents.filter((col("size") > 0) & (times > 0))
        .withColumn("epoch", explode(sequence(lit(0), times - 1)))
        .select(ROW_NO, ROW_KEY, RANDOM_KEY, "epoch", "urn", block.alias("block"))
    )
