"""Tests for byte-level and word-level substring deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardcast.llm import queries
from boardcast.llm.arrays import dense_ranks, mix_hash
from boardcast.llm.blocks import BLOCK_SCHEMA, compare_columns, pack, unpack
from boardcast.llm.recompression import (
    RecompressionRound,
    Stretches,
    compute_window_signatures,
)
from boardcast.llm.substring_dedup import SubstringSettings, remove_repeated_words
from boardcast.llm.suffix_array import sort_suffixes
from boardcast.llm.suffix_dedup import SuffixSettings, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, read_sample_rows, make_documents_df

NUMBERS = st.sampled_from([0, 1, 2, 255, 256, 2**31, 2**40, 2**64 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=40))
def test_dense_ranks_follow_sort_order_and_packing_round_trips(rows):
    columns = list(np.array(rows, np.uint64).reshape(-1, 3).T)
    assert dense_ranks(columns).tolist() == [
        sorted(set(rows)).index(row) for row in rows
    ]
    assert list(zip(*unpack(pack(columns[:1]) + pack(columns[1:])))) == rows


@pytest.mark.parametrize("depth", [5, 19])
def test_suffixes_are_ranked_lexicographically_across_blocks(spark, depth):
    rng = random.Random(depth)
    blocks = [
        [rng.choices([0, 0, 0, 0, 7, 255], k=rng.randrange(60)) for _ in range(9)]
        for _ in range(4)
    ]
    arrays = (
        [np.array([*map(len, strings)]), np.array(sum(strings, []))]
        for strings in blocks
    )
    blocks_df = spark.createDataFrame(
        list(enumerate(map(pack, arrays))), BLOCK_SCHEMA
    ).coalesce(2)
    ranked = sort_suffixes(
        blocks_df, blocks_df, depth, lambda ranks, ties, *_: (ranks, ties), 100
    )

    prefixes = [
        [
            tuple(text[i : i + depth])
            for text in strings
            for i in range(len(text) - depth + 1)
        ]
        for strings in blocks
    ]
    counts = Counter(sum(prefixes, []))
    expected_ranks = {prefix: rank for rank, prefix in enumerate(sorted(counts))}
    actual = {
        block_id: list(zip(*unpack(packed)))
        for block_id, packed in ranked.rows.collect()
    }
    assert actual == {
        block_id: [
            (expected_ranks[prefix], counts[prefix] > 1) for prefix in block_prefixes
        ]
        for block_id, block_prefixes in enumerate(prefixes)
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=9), min_size=1, max_size=4),
    st.integers(1, 24),
    st.randoms(),
)
def test_recompression_keeps_repeated_windows_and_assigns_consistent_signatures(
    phrases, window_size, rng
):
    text = "".join(rng.choice(phrases) for _ in range(30)) + "z" * window_size
    windows = [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
    length = len(text)
    is_candidate = np.arange(length) < len(windows)
    word_columns = (
        [*map(ord, text)],
        [1] * length,
        is_candidate,
        [0] * length,
        [window_size] * length,
    )
    state = Stretches(*map(np.array, ([0], [0], [0], [length], *word_columns)))
    state = state._replace(words=mix_hash(state.words))
    for round_index in range(5):
        replacements = RecompressionRound(state, round_index)
        state = replacements.applied(*compare_columns(replacements.rules()), 5).trimmed(
            window_size
        )
    starts = state.locate(np.flatnonzero(state.suspect))[2]
    assert set(starts) >= {
        i for i, window in enumerate(windows) if windows.count(window) > 1
    }
    window_signature_pairs = set(
        zip(
            (windows[i] for i in starts),
            zip(*compute_window_signatures(state, window_size)),
        )
    )
    assert all(
        len(set(column)) == len(window_signature_pairs)
        for column in zip(*window_signature_pairs)
    )


def collect_outcomes(result_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept)
        for row in result_df.select("doc_id", "removed", "kept").collect()
    )


def build_expected_outcomes(rows, results):
    return Counter(
        (row[0], tuple(spans), kept) for row, (spans, kept) in zip(rows, results)
    )


def make_overlapping_repeat_rows(alphabet, separator):
    """Generate random texts from a small alphabet so that repeats of many lengths overlap."""
    rng = random.Random(5)
    return [
        (n, separator.join(rng.choices(alphabet, k=rng.randrange(200))))
        for n in range(60)
    ]


@pytest.mark.parametrize(
    "rows, options",
    [
        (make_edge_case_rows(), SuffixSettings(block_bytes=2048, keys_per_task=2048)),
        (
            make_overlapping_repeat_rows("aaaabé", ""),
            SuffixSettings(13, block_bytes=256, keys_per_task=512),
        ),
        (make_overlapping_repeat_rows("aaaaaaaaab", ""), SuffixSettings(48)),
        ([(1, "nothing in this text comes twice"), (2, None)], SuffixSettings(8)),
        ([], SuffixSettings(8)),
    ],
    ids=["odd", "tangled", "nearly periodic", "unique", "empty"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, rows, options):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows, clashing=True), options
    )
    expected = brute_force.without_repeated_bytes(
        [row[1] for row in rows], options.min_bytes
    )
    assert collect_outcomes(result_df) == build_expected_outcomes(rows, expected)
    assert result_df.filter("doc != 'mine' OR spans != 'mine'").isEmpty()


@pytest.mark.parametrize(
    "rows, options",
    [
        (
            make_edge_case_rows(),
            SubstringSettings(block_bytes=2048, keys_per_task=2048),
        ),
        (
            make_overlapping_repeat_rows("aab", " "),
            SubstringSettings(12, 5, block_bytes=512, keys_per_task=256),
        ),
        (make_overlapping_repeat_rows("aaaaaaab", "\n"), SubstringSettings()),
        (
            make_overlapping_repeat_rows("abcdefghij", " "),
            SubstringSettings(1, rounds=1),
        ),
        ([(1, "too short"), (2, None)], SubstringSettings(rounds=2)),
        ([], SubstringSettings(rounds=1)),
    ],
    ids=["odd", "tangled", "runs", "single words", "short", "empty"],
)
def test_remove_repeated_words_matches_brute_force(spark, rows, options):
    result_df = remove_repeated_words(
        make_documents_df(spark, rows, clashing=True), options
    )
    expected = brute_force.without_repeated_words(
        [row[:2] for row in rows], options.window_words
    )
    assert collect_outcomes(result_df) == build_expected_outcomes(rows, expected)


def test_dedup_queries_match_brute_force_on_sample_documents(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(small)]
    byte_dedup_results = brute_force.without_repeated_bytes(
        [text for _, text in rows], 400
    )
    assert sorted(queries.suffix_array_dedup(spark, small).collect()) == sorted(
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for (doc_id, text), (spans, kept) in zip(rows, byte_dedup_results)
        for size in [len(text.encode())]
    )
    assert sorted(queries.substring_dedup(spark, small).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(kept.split()),
            hashlib.sha256(kept.encode()).hexdigest(),
        )
        for (doc_id, text), (_, kept) in zip(
            rows, brute_force.without_repeated_words(rows, 20)
        )
        for size in [len(brute_force.split_words(text))]
    )


def test_suffix_array_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic texts: two share 51 long words, two share 51 short words, and one is unique.
    long_passage, short_passage, unique_passage = (
        " ".join(f"{stem}{i}" for i in range(51))
        for stem in ("passage", "w", "unshared")
    )
    texts = [
        f"a{long_passage}b",
        f"c{long_passage}d",
        f"e{short_passage}f",
        f"g{short_passage}h",
        unique_passage,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = sorted(queries.suffix_array_dedup(spark, str(tmp_path)).collect())
    assert len(short_passage) < 400 <= len(long_passage)
    assert [row.n_removed for row in results] == [
        len(long_passage),
        len(long_passage),
        0,
        0,
        0,
    ]
    assert [row.n_bytes for row in results] == list(map(len, texts))
