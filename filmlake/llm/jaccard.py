"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

Documents that share a signature are candidates, but candidate pairs are never materialized. Each
signature is assigned a *pivot*, the smallest id of the documents that have it, and all documents whose
signatures share a pivot form its *neighbourhood*. Any two linked (similar) documents therefore share a
neighbourhood, where a task compares their actual shingles and skips pairs that are already connected.
A thousand near duplicates take about a thousand comparisons. Exact duplicates whose signatures are
computed in the same block take none, because they are collapsed into one representative.

A neighbourhood that is too large for one task is split into chunks. Once the links within chunks are
known, only its *outliers*, the documents outside its largest component, are compared across chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from filmlake.llm.batches import reduce_sorted_groups
from filmlake.llm.prefix_index import BLOCK_BYTES, compute_signatures
from filmlake.llm.shingles import JaccardSimilarity
from filmlake.operators.graph import connected_components
from filmlake.operators.joins import find_hot_keys, lookup, salted_lookup
from filmlake.sources.scratch import materialize

CHUNK_SHINGLES = 250_000

# Approximate maximum number of documents per chunk, regardless of their length.
_CHUNK_DOCUMENTS = 1000
_TILE_KEY = ["pivot", "row", "column"]


def find_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    count_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every input row.

    Components are the connected components of the similarity graph, identified by their smallest ``doc_id``.
    A text that is null or has no words has no links. Rows with the same ``doc_id`` are treated as one
    document with the union of their links; a row with a null ``doc_id`` has no component.

    ``count_links`` adds ``n_links``, the exact number of rows of other documents that a document is linked
    to. No comparison can be skipped in this mode, so runtime is quadratic in the component size.
    ``chunk_shingles`` and ``block_bytes`` bound per-task memory and don't affect the result.
    """
    signatures = materialize(
        compute_signatures(
            documents, similarity, block_bytes, merge_copies=not count_links
        ),
        "signed",
    )
    candidates = signatures.filter("text IS NOT NULL AND doc_id IS NOT NULL")
    members = materialize(
        _build_neighbourhoods(candidates, chunk_shingles), "neighbourhoods"
    )

    def process_tiles(
        tiles: DataFrame, compare: Callable, schema: str = "a long, b long"
    ) -> DataFrame:
        texts = lookup(tiles, candidates.select("doc_id", "text"), "doc_id", "inner")
        results = reduce_sorted_groups(
            texts,
            _TILE_KEY,
            ["probing", "doc_id"],
            partial(compare, similarity=similarity),
            schema,
        )
        return materialize(results, "links")

    exact_duplicate_links = signatures.filter("copy_of <> doc_id").select(
        "copy_of", "doc_id"
    )
    links = process_tiles(_build_intra_chunk_tiles(members), spanning_links).union(
        exact_duplicate_links
    )
    components = connected_components(links)
    chunked_members = _with_component(members.filter("chunks > 1"), components)
    if not (
        flagged_members := materialize(
            _flag_outliers(chunked_members, find_hot_keys(members, "pivot")), "divided"
        )
    ).isEmpty():
        cross_chunk_links = process_tiles(
            _build_cross_chunk_tiles(flagged_members, "component_id"), spanning_links
        )
        components = (
            components
            if cross_chunk_links.isEmpty()
            else connected_components(links.union(cross_chunk_links))
        )
    clustered = _with_component(signatures.select("doc_id", "n_shingles"), components)
    if not count_links:
        return clustered
    counts = process_tiles(
        _build_cross_chunk_tiles(_flag_all_as_outliers(members), "pivots"),
        _count_tile_links,
        "doc_id long, n_links long",
    )
    totals = counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return lookup(clustered, totals, "doc_id").fillna(0, "n_links")


def spanning_links(
    tile: Iterable[dict], similarity: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the links from a tile's ``probing`` documents to earlier documents.

    Documents with the same ``component_id`` are already connected, so one link per component is enough.
    """
    components: dict[int, list[tuple[int, set[bytes]]]] = {}
    parents: dict[int, int] = {}
    for document in tile:
        root = document["component_id"]
        while root in parents:
            root = parents[root]
        shingles = similarity.shingles(document["text"])
        components.setdefault(root, []).append((document["doc_id"], shingles))
        for other_root in (
            [component_id for component_id in components if component_id != root]
            if document["probing"]
            else []
        ):
            match_id = next(
                (
                    doc_id
                    for doc_id, other_shingles in components[other_root]
                    if similarity.links(shingles, other_shingles)
                ),
                None,
            )
            if match_id is not None:
                yield match_id, document["doc_id"]
                smaller_root, root = sorted(
                    (root, other_root),
                    key=lambda component_id: len(components[component_id]),
                )
                components[root] += components.pop(smaller_root)
                parents[smaller_root] = root


def _count_tile_links(
    tile: Iterable[dict], similarity: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    """Count each ``probing`` document's links in a tile. A pair is counted only under its smallest shared pivot."""
    get_shingles = cache(similarity.shingles)
    build_side = defaultdict(Counter)
    for document in tile:
        text, pivots = document["text"], frozenset(document["pivots"])
        if not document["probing"]:
            build_side[text, pivots][document["doc_id"]] += 1
            continue
        candidates = (
            (other_text, id_counts)
            for (other_text, other_pivots), id_counts in build_side.items()
            if min(pivots & other_pivots) == document["pivot"]
        )
        matches = (
            id_counts
            for other_text, id_counts in candidates
            if similarity.links(get_shingles(text), get_shingles(other_text))
        )
        yield document["doc_id"], sum(
            id_counts.total() - id_counts[document["doc_id"]] for id_counts in matches
        )


def _build_neighbourhoods(candidates: DataFrame, chunk_shingles: int) -> DataFrame:
    """Return each ``pivot``'s members, with their ``load`` (fraction of a chunk) and the number of ``chunks``."""
    postings = candidates.select(
        "doc_id", "n_shingles", explode("signatures").alias("signature")
    )
    shared_postings = _with_pivot(postings)
    load = least(
        greatest(col("n_shingles") / chunk_shingles, lit(1 / _CHUNK_DOCUMENTS)),
        lit(0.25),
    )
    members = materialize(
        shared_postings.groupBy("pivot", "doc_id").agg(F.max(load).alias("load")),
        "members",
    )
    chunk_counts = members.groupBy("pivot").agg(ceil(F.sum("load")).alias("chunks"))
    return salted_lookup(members, chunk_counts, "pivot", "inner")


def _with_pivot(postings: DataFrame) -> DataFrame:
    """Keep the postings of signatures shared by multiple documents and add the smallest ``doc_id`` as ``pivot``.

    Window partitions stay small: they hold the few postings of a rare signature, or one row per salt
    of a frequent one.
    """

    def assign_pivot(df: DataFrame, min_col: str, max_col: str) -> DataFrame:
        window = Window.partitionBy("signature")
        with_bounds = df.withColumns(
            {"pivot": F.min(min_col).over(window), "last": F.max(max_col).over(window)}
        )
        return with_bounds.filter("pivot < last").drop("last")

    num_salts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = postings.filter("signature % 2 <> 0").withColumn(
        "salt", pmod(xxhash64("doc_id"), num_salts)
    )
    bounds_by_salt = frequent.groupBy("signature", "salt").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    frequent_with_pivot = lookup(
        frequent,
        assign_pivot(bounds_by_salt, "pivot", "last"),
        ["signature", "salt"],
        "inner",
    ).drop("salt")
    return assign_pivot(
        postings.filter("signature % 2 = 0"), "doc_id", "doc_id"
    ).unionByName(frequent_with_pivot)


def _build_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk.

    Multi-chunk neighbourhoods are partitioned twice with different seeds, so dense clusters connect across chunks.
    """
    replicated = members.withColumn(
        "row", explode(sequence(lit(0), (col("chunks") > 1).cast("int")))
    )
    tile_column = _chunk_id("chunks", col("row")).alias("column")
    return replicated.select(
        "pivot",
        "row",
        tile_column,
        "doc_id",
        expr("doc_id AS component_id"),
        expr("true AS probing"),
    )


def _flag_outliers(members: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Keep multi-component neighbourhoods, adding the outlier flag ``is_stray`` and chunk count ``stray_chunks``."""
    component_loads = members.groupBy("pivot", "component_id").agg(
        F.sum(col("load").cast("decimal(20, 9)")).alias("load")
    )
    pivot_stats = component_loads.groupBy("pivot").agg(
        F.max(struct("load", "component_id"))["component_id"].alias("main"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("stray_chunks"),
    )
    multi_component_members = lookup(
        members, pivot_stats.filter("stray_chunks > 0"), "pivot", "inner", hot=hot_keys
    )
    return multi_component_members.withColumn(
        "is_stray", col("component_id") != col("main")
    )


def _flag_all_as_outliers(members: DataFrame) -> DataFrame:
    """Flag every member as an outlier and add its document's ``pivots``, of which there is at most one per signature."""
    pivots_by_doc = members.groupBy("doc_id").agg(collect_list("pivot").alias("pivots"))
    return members.join(pivots_by_doc, "doc_id").withColumns(
        {"is_stray": lit(True), "stray_chunks": col("chunks")}
    )


def _build_cross_chunk_tiles(members: DataFrame, passthrough_col: str) -> DataFrame:
    """Build tiles in which each chunk of a neighbourhood's outliers probes each chunk of all its members."""

    def explode_chunk_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    payload_cols = ["doc_id", passthrough_col]
    build_side = members.select(
        "pivot",
        explode_chunk_ids("stray_chunks"),
        _chunk_id("chunks", lit(0)),
        lit(False),
        *payload_cols,
    )
    outliers = members.filter("is_stray")
    probe_side = outliers.select(
        "pivot",
        _chunk_id("stray_chunks", lit(1)),
        explode_chunk_ids("chunks"),
        lit(True),
        *payload_cols,
    )
    return build_side.union(probe_side).toDF(*_TILE_KEY, "probing", *payload_cols)


def _chunk_id(count_col: str, seed: Column) -> Column:
    return pmod(xxhash64("doc_id", seed), col(count_col))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components.withColumnRenamed("vertex", "doc_id"), "doc_id")
    return joined.withColumns(
        {
            "component_id": coalesce("component", "doc_id"),
            "component_size": coalesce("size", lit(1)),
        }
    ).drop("component", "size")
