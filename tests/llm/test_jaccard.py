"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from filmlake.llm import queries
from filmlake.llm.jaccard import find_near_duplicates, spanning_links
from filmlake.llm.prefix_index import compute_signatures
from filmlake.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_similar_pairs,
    find_connected_components,
    make_documents,
    generate_prose,
    sample,
    build_shingles,
)
from tests.support import get_data_dir, create_df, rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


def compute_expected_components(documents, similarity=JaccardSimilarity()):
    shingle_sets = {
        doc_id: build_shingles(text, similarity.shingle_words)
        for doc_id, text in documents
    }
    edges = find_similar_pairs(shingle_sets, similarity.threshold)
    components = find_connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
@pytest.mark.parametrize("class_levels", [(5, 10), (0, 0), (1, 2, 3), ()])
def test_sets_at_threshold_share_a_signature_regardless_of_frequencies(
    threshold, class_levels
):
    similarity = JaccardSimilarity(threshold=threshold, class_levels=class_levels)
    rng = np.random.default_rng(0)
    for _ in range(400):
        size = int(rng.choice([1, 2, 3, 5, 8, 15, 16, 21, 43, 64, 170]))
        hashes = np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        levels = rng.integers(rng.integers(1, 13), 13, size).astype(np.uint8)
        # Worst case for prefix filtering: the shingles unique to one set are the rarest or have the lowest hashes.
        unshared_indices = np.argsort(levels * rng.integers(2), kind="stable")[
            : int(size * (1 - threshold))
        ]
        left, right = (
            np.delete(np.arange(size), excluded)
            for excluded in np.split(
                unshared_indices, [rng.integers(len(unshared_indices) + 1)]
            )
        )
        signatures = [
            set(similarity.signatures(hashes[indices], levels[indices]))
            for indices in (left, right)
        ]
        assert signatures[0] & signatures[1]


def test_frequent_shingles_are_indexed_only_in_combinations():
    rng = np.random.default_rng(0)
    left, right = (
        np.append(np.uint64(0), np.sort(rng.integers(2**64, size=99, dtype=np.uint64)))
        for _ in "ab"
    )

    def get_shared_signatures(level):
        return set.intersection(
            *(
                set(JaccardSimilarity().signatures(hashes, np.full(100, level)))
                for hashes in (left, right)
            )
        )

    assert (
        get_shared_signatures(level=1) == {0}
        and not get_shared_signatures(level=8)
        and not get_shared_signatures(level=12)
    )
    long_doc_hashes = np.sort(rng.integers(2**64, size=50_000, dtype=np.uint64))
    assert len(
        JaccardSimilarity().signatures(
            long_doc_hashes, np.full(len(long_doc_hashes), 12)
        )
    ) < 4 * len(long_doc_hashes)


def test_near_duplicate_cluster_needs_about_one_comparison_per_document(monkeypatch):
    rng = random.Random(0)
    base_text = generate_prose(0, 200)
    original_links = JaccardSimilarity.links
    calls = []
    monkeypatch.setattr(
        JaccardSimilarity,
        "links",
        lambda *args: calls.append(1) or original_links(*args),
    )
    near_duplicates = [
        dict(
            doc_id=n,
            component_id=n,
            probing=True,
            text=apply_random_edits(rng, base_text, 1).encode(),
        )
        for n in range(800)
    ]
    assert (
        len(list(spanning_links(near_duplicates, JaccardSimilarity())))
        == len(calls)
        == 799
    )


def test_query_matches_brute_force(spark):
    documents = rows(sample(spark, "documents", "sf0.001"), "doc_id", "text")
    result_df = queries.near_duplicate_classes(spark, get_data_dir("sf0.001"))
    assert rows(result_df, *RESULT_COLUMNS) == [
        row[:3] for row in compute_expected_components(documents)
    ]


@pytest.mark.parametrize(
    ("similarity", "chunk_shingles"),
    [
        (JaccardSimilarity(), 250_000),
        (JaccardSimilarity(2, Fraction(2, 3), (2, 5)), 300),
    ],
)
def test_clusters_chains_and_singletons_match_brute_force_regardless_of_chunking(
    spark, configure, similarity, chunk_shingles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    chain = [generate_prose(2, 60)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[generate_prose(3, 30)] * 40,
        "one two",
        "É b",
        "é b",
    ]
    texts += [
        apply_random_edits(rng, generate_prose(1, 50), rng.randint(1, 9))
        for _ in range(150)
    ]
    texts += [
        " ".join(generate_prose(4, 20).split()[:count]) for count in (7, 8, 10, 12, 15)
    ]
    rng.shuffle(texts)
    expected = compute_expected_components(enumerate(texts), similarity)
    documents_df = make_documents(spark, texts)
    with_link_counts_df = find_near_duplicates(
        documents_df, similarity, True, chunk_shingles, block_bytes=100_000
    )
    assert rows(with_link_counts_df, *RESULT_COLUMNS, "n_links") == expected
    components_df = find_near_duplicates(
        documents_df, similarity, False, chunk_shingles, block_bytes=100_000
    )
    assert rows(components_df, *RESULT_COLUMNS) == [row[:3] for row in expected]


def test_signatures_are_computed_once_per_block_for_exact_duplicates(spark):
    signature_rows = compute_signatures(
        make_documents(spark, [generate_prose(0, 60)] * 2000 + [""] * 100),
        JaccardSimilarity(),
    ).collect()
    representative_ids = {row.doc_id for row in signature_rows if row.signatures}
    assert (
        0 in representative_ids
        and len(representative_ids) <= spark.sparkContext.defaultParallelism
    )
    assert {
        row.doc_id for row in signature_rows if row.copy_of in representative_ids
    } == set(range(2000)) - representative_ids


def test_shared_passage_alone_produces_no_candidates(spark):
    signatures_df = compute_signatures(
        make_documents(
            spark,
            [f"{generate_prose(0, 60)} {generate_prose(n, 40)}" for n in range(1, 300)],
        ),
        JaccardSimilarity(),
    )
    assert set(rows(signatures_df.select(F.size("signatures"), "text"))) == {(0, None)}


def test_handles_null_and_duplicate_ids_column_name_collisions_and_empty_input(spark):
    text_a = generate_prose(1, 9)
    text_b = generate_prose(2, 9)
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (None, text_a),
            (5, text_a),
            (5, text_a),
            (5, text_b),
            (7, text_a),
            (3, text_b),
            (9, None),
        ],
    )
    result_df = find_near_duplicates(
        documents_df.withColumns(
            {name: lit("mine") for name in ("block", "pivot", "component_id")}
        )
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (None, 5, None),
        (3, 5, 3),
        (5, 5, 3),
        (5, 5, 3),
        (5, 5, 3),
        (7, 5, 3),
        (9, 0, 9),
    ]
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
