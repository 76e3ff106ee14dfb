"""Random assignment of numbered blocks to shards, equivalent to a uniform global shuffle.

Blocks come from several groups (urns) and are never sorted. The root of a binary tree over the
shards holds each urn's block count. Every node assigns its left child exactly as many blocks as
that child's shards hold, and a multivariate hypergeometric sample determines the count per urn.
Each leaf ends up with a range of draw indices per urn, which a keyed permutation maps to block
numbers. See Sanders et al., "Efficient Parallel Random Sampling" (2018). All randomness is
hash-based, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from meterloom.functions.evaluation import bound

# The total tail probability beyond this distance from the mean is below double precision.
_MAX_STD_DEVIATIONS = 10
_PERMUTATION_ROUNDS = 48
_LEVELS_PER_STAGE = 4


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each ``block`` of each ``urn`` to a ``shard``. Shard sizes differ by at most one.

    ``quotas`` holds the number of ``blocks`` per ``urn``. Each tree node is a single row with one
    entry per urn, so the caller must limit the number of urns.
    """
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full_range = _urn_draw_range(col("urn"), lit(0).cast("long"), col("blocks"))
    nodes = quotas.agg(
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        sort_array(collect_list(full_range)).alias("shares"),
        F.sum("blocks").alias("all_blocks"),
    )
    left_counts = _sample_left_counts(num_shards, seed)
    children = _split_node()
    depth = (num_shards - 1).bit_length()
    for level in range(1, depth + 1):
        nodes = nodes.withColumn("to_left", left_counts).select(
            inline(children), "all_blocks"
        )
        nodes = nodes.filter("low < high")
        if level % _LEVELS_PER_STAGE == 0 or level == depth:
            nodes = nodes.repartition(min(num_partitions, 2**level), "low")

    leaves = nodes.select(col("low").alias("shard"), inline("shares")).filter(
        "count > 0"
    )
    draw_indices = sequence("first", col("first") + col("count") - 1)
    draws = leaves.join(broadcast(quotas), "urn").withColumn(
        "turn", explode(draw_indices)
    )
    block = permute_index(col("turn"), col("blocks"), xxhash64(lit(seed), "urn"))
    return draws.select("urn", block.alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Selects one outcome by weighted reservoir sampling, computing the weights from the ratio of
    consecutive outcome probabilities.
    """
    success_rate = coalesce(try_divide(successes, population), lit(0.0))
    margin = _MAX_STD_DEVIATIONS * (sqrt(draws * success_rate * (1 - success_rate)) + 1)
    lower = greatest(
        lit(0), draws + successes - population, floor(draws * success_rate - margin)
    )
    upper = least(successes, draws, ceil(draws * success_rate + margin))

    def make_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), selected.alias("held")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        total_weight = acc["seen"] + acc["weight"]
        uniform = shiftrightunsigned(xxhash64(key, outcome), 11) / 2.0**53
        ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        ratio /= population - successes - draws + outcome + 1
        selected = when(uniform * total_weight < acc["weight"], outcome).otherwise(
            acc["held"]
        )
        return make_state(acc["weight"] * ratio, total_weight, selected)

    return aggregate(
        sequence(lower, upper), make_state(lit(1.0), lit(0.0), lower), update_reservoir
    )["held"]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed random permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        should_swap = xxhash64(key, round_no, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(sequence(lit(1), lit(_PERMUTATION_ROUNDS)), index, swap_or_not)


def _urn_draw_range(urn: Column, start: Column, count: Column) -> Column:
    """Build a struct describing a node's range of draw indices for one urn."""
    return struct(urn.alias("urn"), start.alias("first"), count.alias("count"))


def _node_midpoint() -> Column:
    return shiftright(col("low") + col("high"), 1)


def _sample_left_counts(num_shards: int, seed: int) -> Column:
    """Sample multivariate hypergeometric counts, conditioning each urn on the previous ones."""

    def count_blocks_before(shard: Column) -> Column:
        return call_function("div", col("all_blocks") * shard, lit(num_shards))

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("total"), draws.alias("wanted"), counts.alias("counts")
        )

    def sample_urn(acc: Column, urn_range: Column) -> Column:
        key = xxhash64(lit(seed), "low", "high", urn_range["urn"])
        return bound(
            sample_hypergeometric(acc["total"], urn_range["count"], acc["wanted"], key),
            lambda count: make_state(
                acc["total"] - urn_range["count"],
                acc["wanted"] - count,
                array_append(acc["counts"], count),
            ),
        )

    start, middle, end = map(
        count_blocks_before, (col("low"), _node_midpoint(), col("high"))
    )
    initial_state = make_state(end - start, middle - start, array().cast("array<long>"))
    return aggregate("shares", initial_state, sample_urn)["counts"]


def _split_node() -> Column:
    def make_child(low: Column, high: Column, urn_ranges: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"), urn_ranges.alias("shares"))

    left = zip_with(
        "shares", "to_left", lambda r, n: _urn_draw_range(r["urn"], r["first"], n)
    )
    right = zip_with(
        "shares",
        "to_left",
        lambda r, n: _urn_draw_range(r["urn"], r["first"] + n, r["count"] - n),
    )
    return array(
        make_child(col("low"), _node_midpoint(), left),
        make_child(_node_midpoint(), col("high"), right),
    )
