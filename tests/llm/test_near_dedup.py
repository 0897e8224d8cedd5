"""Tests for weighted MinHash signatures and near-duplicate clustering against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boardcast.llm import queries
from boardcast.llm.components import connected_components
from boardcast.llm.crowds import DISTANT_GROUP, prune_bucket_members
from boardcast.llm.dart_minhash import (
    WeightedSets,
    compute_dart_signatures,
    paired_similarities,
    build_shingle_sets,
    similarity_matrix,
)
from boardcast.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    make_documents_df,
)


@pytest.mark.parametrize(
    "elements, heaviest", [(1, 3), (5, 1000), (300, 2.5), (50_000, 1)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, heaviest):
    weights = np.random.default_rng(elements).uniform(0.1, heaviest, (2, elements))
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    sets = WeightedSets(2, np.repeat([0, 1], elements), element_ids, weights.ravel())
    left, right = compute_dart_signatures(sets, 4096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.03)
    assert np.array_equal(compute_dart_signatures(sets.between(1, 2), 4096)[0], right)


def test_exact_similarities_match_brute_force():
    base_text = generate_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 600,
        base_text,
        base_text + " " + base_text,
        replace_random_words(base_text, 2, 3),
    ]
    shingle_counts = [brute_force.count_shingles(text) for text in texts]
    expected = np.array(
        [
            [brute_force.jaccard_similarity(a, b) for a in shingle_counts]
            for b in shingle_counts
        ]
    )
    assert np.array_equal(
        similarity_matrix(build_shingle_sets(pa.array(texts), 5)), expected
    )
    adjacent_sets = (
        build_shingle_sets(pa.array(part), 5) for part in (texts[1:], texts[:-1])
    )
    assert np.array_equal(paired_similarities(*adjacent_sets), np.diag(expected, 1))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(200, 600)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    roots = brute_force.find_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def collect_class_ids(result_df):
    return dict(result_df.select("doc_id", "class_id").collect())


@pytest.mark.parametrize(
    "crowd_chunks", [1, 1_000], ids=["thinned out", "all in tiles"]
)
def test_oversized_buckets_preserve_edges_near_threshold(
    spark, as_on_a_cluster, crowd_chunks
):
    base_text = generate_text("story", 150)
    texts = [replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(120)]
    for step in range(12):
        base_text = replace_random_words(base_text, -step, 3)
        texts.append(base_text)
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts + texts[:1] * 50))
    settings = NearDedupSettings(
        bands=16, band_rows=2, tile_nodes=24, crowd_chunks=crowd_chunks
    )
    expected = brute_force.cluster_near_duplicates(rows)
    assert 10 < len(set(expected.values())) < 100
    assert (
        collect_class_ids(
            find_near_duplicate_clusters(make_documents_df(spark, rows), settings)
        )
        == expected
    )


def test_bucket_pruning_leaves_only_comparisons_with_shared_template(spark):
    template = generate_text("template", 104)
    # The template has 100 shingles, so 25 extra words put a text exactly at the threshold.
    extra_word_counts = [0, *[15] * 10, *[25] * 10, *[26] * 10]
    texts = [
        " ".join([template, *(f"w{node}x{i}" for i in range(count))])
        for node, count in enumerate(extra_word_counts)
    ]
    # Shingles shared only within a text's own component must not prevent it from being pruned.
    texts, roots = [*texts, texts[-1] + " more"], [*range(len(texts)), len(texts) - 1]
    members_df = spark.createDataFrame(
        [
            (1, node, root, brute_force.count_shingles(text).total(), text)
            for node, (root, text) in enumerate(zip(roots, texts))
        ],
        "bucket long, node long, root long, shingles long, text string",
    )
    remaining_df = prune_bucket_members(
        members_df.drop("text"), members_df.select("node", "text"), 5, 0.8
    )
    group_by_node = dict(remaining_df.select("node", "party").collect())
    assert group_by_node == {0: 0} | dict.fromkeys(range(1, 21), DISTANT_GROUP)


def test_keeps_one_document_per_cluster_on_edge_cases(spark):
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    representative_indices = set(
        brute_force.cluster_near_duplicates(
            [(n, row[1]) for n, row in enumerate(rows)]
        ).values()
    )
    docs = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in representative_indices
    )
    cluster_rows = find_near_duplicate_clusters(docs).collect()
    assert Counter(row.doc_id for row in cluster_rows) == Counter(
        row[0] for row in rows
    )
    assert {row.class_id for row in cluster_rows} == {
        rows[i][0] for i in representative_indices
    }
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_dedup_query_matches_brute_force_on_sample_documents(spark, medium):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(medium)]
    assert collect_class_ids(
        queries.minhash_near_dedup(spark, medium)
    ) == brute_force.cluster_near_duplicates(rows)
