"""Collaboration analyses on the person-film credits graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from filmlake.operators.graph import connected_components, distances
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.operators.similarity import count_overlaps, find_overlapping_sets
from filmlake.sources.scratch import materialize

# 2 ** 11 HyperLogLog registers give a standard error of 2.3%; small crews are counted exactly.
_SKETCH_BITS = 11
# Iterations between score checkpoints. In between, Spark reuses the shuffled credits.
_CHECKPOINT_INTERVAL = 3


def deduplicate_credits(filmography: DataFrame) -> DataFrame:
    """Return distinct (film, person) pairs, ignoring roles."""
    return filmography.select("film_id", "person_id").distinct()


def frequent_collaborators(
    filmography: DataFrame, films: DataFrame, min_films: int = 3
) -> DataFrame:
    """Find all pairs of people who share at least ``min_films`` films in the catalog."""
    hot_film_keys = find_hot_keys(filmography, "film_id")
    credits_with_year = lookup(
        deduplicate_credits(filmography),
        films.select("film_id", "year"),
        "film_id",
        "inner",
        hot=hot_film_keys,
    )
    pairs = count_overlaps(
        credits_with_year.selectExpr(
            "person_id AS set_id", "film_id AS item", "year AS value"
        ),
        min_films,
    )
    return pairs.toDF("person_a", "person_b", "shared_films", "first_year", "last_year")


def find_similar_crews(
    filmography: DataFrame, min_people: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find film pairs with at least ``min_people`` shared crew and ``min_similarity`` Jaccard similarity."""
    crews = deduplicate_credits(filmography).selectExpr(
        "film_id AS set_id", "person_id AS item"
    )
    return (
        find_overlapping_sets(crews, min_people, min_similarity)
        .groupBy(col("set_a").alias("film_a"), col("set_b").alias("film_b"))
        .agg(
            count("*").alias("shared_people"),
            expr("count(*) / (max(sizes) - count(*)) AS similarity"),
        )
        .filter(
            (col("shared_people") >= min_people) & (col("similarity") >= min_similarity)
        )
    )


def find_connected_components(filmography: DataFrame) -> DataFrame:
    """Assign each credited person to a connected component, with shared films as edges."""
    # Linking each person to one representative per crew gives the same components as all pairs would.
    representatives = filmography.groupBy("film_id").agg(F.min("person_id").alias("b"))
    edges = salted_lookup(
        filmography.selectExpr("film_id", "person_id AS a"),
        representatives,
        "film_id",
        "inner",
    )
    components = connected_components(edges.select("a", "b").distinct())
    return components.selectExpr(
        "vertex AS person_id", "component AS component_id", "size AS component_size"
    )


def compute_degrees_of_separation(filmography: DataFrame) -> DataFrame:
    """Compute shortest-path distances, in shared films, from the most prolific person; null if unreachable."""
    credits = materialize(deduplicate_credits(filmography), "credits")
    film_counts = credits.groupBy("person_id").count()
    source = film_counts.orderBy(desc("count"), "person_id").limit(1)
    return film_counts.select("person_id").join(
        distances(credits, source, "person_id", "film_id"), "person_id", "left"
    )


def compute_pagerank(
    filmography: DataFrame, num_iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for people, splitting each score evenly across their films and then each film's crew."""
    credits = materialize(deduplicate_credits(filmography), "credits")
    # Scores average 1 during iteration and are normalized to sum to 1 at the end.
    scores = credits.groupBy("person_id").agg(
        count("*").alias("film_count"), lit(1.0).alias("score")
    )
    num_people = scores.count()
    hot_person_keys = find_hot_keys(credits, "person_id")
    hot_film_keys = find_hot_keys(credits, "film_id")
    for iteration in range(1, num_iterations + 1):
        person_contributions = scores.selectExpr(
            "person_id", "score / film_count AS part"
        )
        edge_contributions = lookup(
            credits, person_contributions, "person_id", "inner", hot=hot_person_keys
        )
        film_contributions = edge_contributions.groupBy("film_id").agg(
            avg("part").alias("part")
        )
        scores = (
            lookup(credits, film_contributions, "film_id", "inner", hot=hot_film_keys)
            .groupBy("person_id")
            .agg(
                count("*").alias("film_count"),
                (F.sum("part") * damping + (1 - damping)).alias("score"),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = materialize(scores, "scores")
    return scores.select(
        "person_id",
        "film_count",
        (col("score") / max(num_people, 1)).alias("influence"),
    )


def estimate_collaborator_counts(filmography: DataFrame) -> DataFrame:
    """Estimate each person's distinct collaborator count by merging per-film HyperLogLog sketches."""
    credits = deduplicate_credits(filmography)
    crew_sketches = credits.groupBy("film_id").agg(
        hll_sketch_agg("person_id", _SKETCH_BITS).alias("crew")
    )
    collaborator_count = greatest(
        hll_sketch_estimate(hll_union_agg("crew")) - 1, lit(0)
    )
    sketches_by_person = lookup(
        credits,
        crew_sketches,
        "film_id",
        "inner",
        hot=find_hot_keys(filmography, "film_id"),
    ).groupBy("person_id")
    return sketches_by_person.agg(
        count("*").alias("film_count"),
        collaborator_count.alias("collaborator_estimate"),
    )
