"""Tests that branch-and-bound top-k search matches brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from boardcast.llm import queries
from boardcast.llm.top_k import (
    MAX_SCORE,
    Columns,
    SearchLayout,
    quantize_vector,
    prune_and_score,
    top_k_inner_product,
)
from tests.llm.brute_force import find_top_k_matches
from tests.llm.corpora import read_sample_rows

SMALL_SEARCH_LAYOUT = SearchLayout(
    150, 9, tile_candidates=40, tile_queries=4, block_dimensions=3
)


@pytest.mark.parametrize(
    "largest", [1, 100, 2**29], ids=["ties", "ordinary", "beyond doubles"]
)
def test_top_k_matches_brute_force_with_small_layout(spark, largest):
    rng = random.Random(largest)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(11)] for n in range(-50, 250)
    }
    vectors |= {n: vectors[0] for n in range(300, 450)} | {
        500: [0] * 11,
        510: [],
        520: [largest],
    }
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id long, vector array<long>"
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, SMALL_SEARCH_LAYOUT
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }
    assert sorted(result_df.collect()) == find_top_k_matches(query_vectors, vectors, 5)


def test_top_k_includes_large_magnitude_vectors(spark):
    rng = random.Random(5)
    vectors = {n: [rng.randint(-99, 99) for _ in range(11)] for n in range(200)}
    vectors |= {
        n: [rng.randint(-(2**52), 2**52) for _ in range(11)] for n in (3, 101, 199)
    }
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id long, vector array<long>"
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, SMALL_SEARCH_LAYOUT
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }
    assert sorted(result_df.collect()) == find_top_k_matches(query_vectors, vectors, 5)


def test_scores_are_exact_despite_intermediate_overflow_and_saturate_at_64_bits(spark):
    big = 2**40
    vectors = {
        0: [big, 0, 3, big],
        1: [big, 0, 5, -big],
        2: [big],
        3: [-big],
        4: [big, 0, 0, big],
    }
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id long, vector array<long>"
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id = 0"), vectors_df, 5, SMALL_SEARCH_LAYOUT
    )
    expected = [(2, MAX_SCORE), (4, MAX_SCORE), (1, 15), (3, -MAX_SCORE)]
    assert [row[2:] for row in sorted(result_df.collect())] == expected


def test_prunes_candidates_that_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-50, 50, (500, 32))
    tile = Columns.of(pa.table({"id": range(500), "vector": vectors.tolist()}), 32)
    scores = vectors[1:] @ vectors[0]
    _, remaining_candidates, _ = prune_and_score(
        tile.part(0, 1), tile, np.sort(scores)[[-6]], block=4
    )
    assert set(np.argsort(scores)[-5:] + 1) == set(remaining_candidates)


def test_top_k_handles_invalid_vectors_duplicates_and_empty_input(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e38, 1.0],
    ]
    valid_vector_rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors, 10), *valid_vector_rows],
        "vec_id long, id array<float>",
    )
    vectors_df = vectors_df.withColumns(
        {"vector": quantize_vector("id", 256), "score": vectors_df.vec_id}
    )
    score = 128 * 256 - 256
    assert sorted(top_k_inner_product(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, score),
        (2, 1, 1, score),
    ]
    assert top_k_inner_product(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert (
        top_k_inner_product(vectors_df.limit(0), vectors_df.limit(0), 5).collect() == []
    )


def test_top_k_query_matches_brute_force_on_sample_embeddings(spark, small):
    vectors = {
        row["vec_id"]: [math.floor(256 * value) for value in row["embedding"]]
        for row in read_sample_rows(small, "embeddings")
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert sorted(queries.exact_top_k(spark, small).collect()) == find_top_k_matches(
        query_vectors, vectors, 5
    )
