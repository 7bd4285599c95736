"""Connected components and shortest distances, implemented as iterative joins.

Each iteration is materialized to shared scratch storage, so lineage stays short and a lost executor
costs at most one iteration. Neighbours are only aggregated, never collected into a list, so vertex
degree is unbounded.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import IntegralType

from filmlake.operators.joins import (
    find_hot_keys_for_tables,
    find_hot_keys,
    lookup,
    salted_lookup,
)
from filmlake.operators.ordering import with_surrogate_key
from filmlake.sources.scratch import materialize, new_scratch_path

# One hop would contract only half of a high-degree vertex's neighbours per iteration; more hops contract them all.
_MAX_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` of the edges ``(a, b)`` with its ``component`` and the component's ``size``.

    A component is identified by its smallest vertex. The graph is contracted until no edges remain:
    each iteration maps every vertex to the one with the lowest hash within a few hops. Reseeding the
    hash per iteration removes a constant fraction of the vertices on average, so even a long chain
    takes a logarithmic number of iterations (based on Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A self-loop only declares its vertex.
    """
    edges = materialize(edges, "edges")
    labels = _ends(edges).distinct().withColumn("label", col("vertex"))
    if not isinstance(edges.schema["a"].dataType, IntegralType):
        labels = with_surrogate_key(labels, "label")
        hot_vertices = find_hot_keys(_ends(edges), "vertex")
        for endpoint in ("a", "b"):
            labeled_edges = lookup(
                edges,
                labels.withColumnRenamed("vertex", endpoint),
                endpoint,
                "inner",
                hot=hot_vertices,
            )
            edges = labeled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
    mappings = []
    while not (edges := _simplify_edges(edges)).isEmpty():
        hot_vertices = find_hot_keys(_ends(edges), "vertex")
        mappings.append(
            materialize(
                _find_contraction_targets(edges, hot_vertices, seed=len(mappings)),
                "moves",
            )
        )
        edges = _relabel_vertices(
            _relabel_vertices(edges, "a", mappings[-1], hot_vertices),
            "b",
            mappings[-1],
            hot_vertices,
        )
    if mappings:
        # Compose the mappings in reverse, smallest first, so each iteration's rows are processed once.
        composed_mapping = mappings.pop()
        for mapping in reversed(mappings):
            composed_mapping = _relabel_vertices(
                mapping, "target", composed_mapping, find_hot_keys(mapping, "target")
            )
        labels = materialize(
            _relabel_vertices(labels, "label", composed_mapping), "labels"
        )
    components = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return salted_lookup(labels, components, "label", "inner").drop("label")


def distances(
    memberships: DataFrame, sources: DataFrame, member: str, group: str
) -> DataFrame:
    """Return each reachable member's shortest ``distance`` to any of ``sources``, counted in shared groups.

    The breadth-first search alternates between members and groups, so member pairs are never built.
    Each group is visited once, after which its memberships are dropped from the search. Each frontier
    is written to storage, which lets Spark broadcast a small one instead of shuffling the memberships.
    """
    spark = memberships.sparkSession
    hot_members, hot_groups = find_hot_keys_for_tables(
        (memberships, member), (memberships, group)
    )
    output_path = new_scratch_path(spark, "distances")
    output_schema = sources.select(member, lit(0).alias("distance")).schema
    frontier = sources.select(member)
    remaining = memberships.select(member, group)
    for distance in count():
        frontier.write.parquet(f"{output_path}/distance={distance}")
        frontier = spark.read.schema(output_schema[:1]).parquet(
            f"{output_path}/distance={distance}"
        )
        visited_groups = (
            lookup(remaining, frontier, member, "left_semi", hot=hot_members)
            .select(group)
            .distinct()
        )
        visited_groups = materialize(
            visited_groups.withColumn("_crossed", lit(True)), "groups"
        )
        if visited_groups.isEmpty():
            return spark.read.schema(output_schema).parquet(output_path)
        flagged = materialize(
            lookup(remaining, visited_groups, group, hot=hot_groups), "memberships"
        )
        # Earlier frontiers' groups were dropped, so a visited group holds only the current frontier and new members.
        frontier = (
            flagged.filter("_crossed")
            .select(member)
            .distinct()
            .join(frontier, member, "left_anti")
        )
        remaining = flagged.filter("_crossed IS NULL").drop("_crossed")


def _ends(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS vertex")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges."""
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_contraction_targets(
    edges: DataFrame, hot_vertices: Sequence[int], seed: int
) -> DataFrame:
    """Map each ``vertex`` to its ``target``, the vertex with the lowest hash within ``_MAX_HOPS`` hops."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS vertex, b AS neighbour), struct(b AS vertex, a AS neighbour)))"
    )
    min_hash_target = expr(f"min_by(target, xxhash64(target, {seed})) AS target")
    candidates = directed_edges.selectExpr(
        "vertex", "explode(array(vertex, neighbour)) AS target"
    )
    for _ in range(_MAX_HOPS - 1):
        neighbour_targets = candidates.groupBy(col("vertex").alias("neighbour")).agg(
            min_hash_target
        )
        candidates = lookup(
            directed_edges, neighbour_targets, "neighbour", "inner", hot=hot_vertices
        )
    return candidates.groupBy("vertex").agg(min_hash_target)


def _relabel_vertices(
    rows: DataFrame, column: str, mapping: DataFrame, hot_vertices: Sequence[int] = ()
) -> DataFrame:
    """Replace each vertex in ``column`` with its target, leaving unmapped vertices unchanged."""
    joined = lookup(
        rows,
        mapping.selectExpr(f"vertex AS {column}", "target AS _moved"),
        column,
        hot=hot_vertices,
    )
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")
