"""Connected components, and links derived from shared set memberships."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from meterloom.operators.keys import semi_join, attach
from meterloom.sinks.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the links (``a``, ``b``) to the minimum node of its ``component``.

    The minimum node itself is omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so even a long chain
    converges in few iterations, and the number of edges never grows.
    """
    oriented = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(oriented.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def link_by_two_shared_sets(memberships: DataFrame) -> DataFrame:
    """Return links (``a``, ``b``) that connect members sharing two or more sets.

    The links yield the same connected components as linking every such pair.

    ``memberships`` holds distinct pairs of the string columns ``member`` and ``set``. A set may
    have any number of members, but each member's sets are processed by a single task.

    A linear pass first links members that share many sets, since they would make an exhaustive
    search expensive. That search then covers only the sets that can still merge components.
    """
    initial_links = connected_components(_find_heuristic_links(memberships)).toDF(
        "a", "b"
    )
    return initial_links.union(
        _find_four_cycle_links(
            materialize(
                _get_unresolved_memberships(memberships, initial_links), "undecided"
            )
        )
    )


def _find_heuristic_links(memberships: DataFrame) -> DataFrame:
    """Link members that share two consecutive sets, and link members to recurring set leaders.

    A set's leader is its member with the most sets. A member is linked to any leader of two or more
    of its sets.
    """
    member_window = Window.partitionBy("member")
    enriched = memberships.withColumns(
        {
            "next": lead("set").over(member_window.orderBy("set")),
            "sets": count("*").over(member_window),
        }
    )
    enriched = materialize(enriched, "memberships")

    def link_to_leader(df: DataFrame, *by: str) -> DataFrame:
        leader = F.max(struct("sets", "member"))["member"].alias("leader")
        return attach(df, df.groupBy(*by).agg(leader), by).select("member", "leader")

    consecutive_links = link_to_leader(
        enriched.filter(col("next").isNotNull()), "set", "next"
    )
    leader_counts = link_to_leader(enriched, "set").groupBy("member", "leader").count()
    return consecutive_links.union(
        leader_counts.filter(col("count") > 1).drop("count")
    ).toDF("a", "b")


def _get_unresolved_memberships(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the memberships that could merge two of the components found so far.

    Components are ranked by size. If two members of different components share two sets, the
    lower-ranked member is outranked in both, and at least one of the two isn't the largest set in
    which it is outranked. So only sets with a member that is outranked there and in another set are
    kept, and only members of a set that isn't the largest for such an outranked member.
    """
    labelled = attach(
        memberships, components.toDF("member", "component"), ["member"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "member"))
    sizes = components.groupBy(col("b").alias("component")).agg(
        count("*").alias("size")
    )
    ranked = attach(labelled, sizes, ["component"], "left").select(
        "member", "set", struct(coalesce("size", lit(0)), "component").alias("rank")
    )
    ranked = materialize(ranked, "ranked")
    set_stats = ranked.groupBy("set").agg(
        F.max("rank").alias("top"), count("*").alias("members")
    )
    member_window = Window.partitionBy("member")
    outranked = (
        attach(ranked, set_stats, ["set"])
        .filter(col("rank") < col("top"))
        .withColumn("times", count("*").over(member_window))
        .withColumn(
            "place", row_number().over(member_window.orderBy(desc("members"), "set"))
        )
    )
    candidate_sets = (
        outranked.filter("times > 1").groupBy("set").agg(F.max("place").alias("place"))
    )
    candidate_memberships = materialize(
        attach(memberships, candidate_sets, ["set"]), "contested"
    )
    candidate_members = (
        candidate_memberships.filter("place > 1").select("member").distinct()
    )
    return semi_join(candidate_memberships, candidate_members, ["member"]).drop("place")


def _find_four_cycle_links(memberships: DataFrame) -> DataFrame:
    """Find links by exhaustive search for 4-cycles, formed by two members and two shared sets.

    As in Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985), each cycle is
    searched only from its highest-degree vertex, along two-hop paths through lower-degree ones.
    This avoids enumerating all pairs of a large set's members or of a high-degree member's sets.
    """
    arcs = materialize(_build_degree_ranked_arcs(memberships), "arcs")
    ascending_arcs = arcs.filter(col("end") > col("via")).withColumnRenamed(
        "end", "top"
    )
    paths = attach(arcs, ascending_arcs, ["via"]).filter(col("end") < col("top"))
    paths = materialize(
        paths.select(
            col("top.is_member").alias("between_members"),
            *(col(f"{vertex}.name").alias(vertex) for vertex in ("top", "end", "via")),
        ),
        "paths",
    )
    endpoint_cols = ["between_members", "top", "end"]
    cycles = (
        paths.groupBy(*endpoint_cols)
        .agg(count("*").alias("paths"), F.min("via").alias("least_via"))
        .filter(col("paths") > 1)
    )
    direct_links = cycles.filter("between_members").select("top", "end")
    # Members common to two sets form a clique, but a star is enough to connect them.
    star_links = attach(
        paths, cycles.filter(~col("between_members")), endpoint_cols
    ).select("via", "least_via")
    return direct_links.union(star_links).toDF("a", "b")


def _build_degree_ranked_arcs(memberships: DataFrame) -> DataFrame:
    """Expand memberships into arcs in both directions, with vertices that sort by degree first."""
    with_degrees = memberships
    for side in ("member", "set"):
        degrees = memberships.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        with_degrees = attach(
            with_degrees, degrees.filter(col(f"{side}_degree") > 1), [side]
        )
    member_vertex, set_vertex = (
        struct(
            col(f"{side}_degree").alias("degree"),
            lit(side == "member").alias("is_member"),
            col(side).alias("name"),
        )
        for side in ("member", "set")
    )
    forward_arc = struct(member_vertex.alias("via"), set_vertex.alias("end"))
    reverse_arc = struct(set_vertex.alias("via"), member_vertex.alias("end"))
    return with_degrees.select(inline(array(forward_arc, reverse_arc)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = attach(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = attach(edges, _min_neighbours(edges), ["high"])
    return joined.select(node.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_leaf") == 1) & (col("edges") > 1)).isEmpty()
