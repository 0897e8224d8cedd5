"""Tests for per-source targets, the quota-splitting tree and the mixed corpus."""

from collections import Counter, defaultdict
from itertools import cycle
from statistics import pvariance

import pytest

from boardcast.llm import queries
from boardcast.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_corpus,
    build_mix_report,
    split_quotas,
)
from tests.comparison import get_executed_plan
from tests.llm.brute_force import compute_mix_targets, split_words
from tests.llm.corpora import make_edge_case_rows, read_sample_rows, make_documents_df


def assert_meets_targets(report, rows):
    """Assert that the report covers every input row and meets each source's word target.

    ``rows`` holds ``(doc_id, text, source)`` tuples.
    """
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in report) == expected
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in compute_mix_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2])))
    ).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_source_mix_query_meets_targets_on_sample_documents(spark, medium):
    report = queries.source_mix(spark, medium)
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in read_sample_rows(medium)
    ]
    assert_meets_targets(report.collect(), rows)
    source_totals = report.groupBy("source", "target").sum("taken").collect()
    assert all(
        taken == pytest.approx(target, rel=0.04) for _, target, taken in source_totals
    )
    assert not any(
        keyword in get_executed_plan(report)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_mixed_corpus_matches_report_on_edge_cases(spark, as_on_a_cluster):
    rows = make_edge_case_rows() + [
        (900, None, None, "wordless"),
        (901, "x " * 9000, None, "🚀"),
    ]
    rows += [(902, "y " * 30_000, None, "Ａ"), (903, "z", None, "")]
    docs = make_documents_df(spark, rows, clashing=True)
    settings = MixSettings(block_words=64, fewest_shards=5)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    report = build_mix_report(docs, weights, settings).collect()
    assert_meets_targets(report, [(row[0], row[1], row[3]) for row in rows])

    mixed_df = mix_corpus(docs.repartition(7), weights, settings)
    assert mixed_df.columns == [*docs.columns, "shard"]
    mixed_rows = mixed_df.collect()
    assert Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_rows
    ) == Counter(
        (row.doc_id, row.size)
        for row in report
        for _ in range(row.taken // max(row.size, 1))
    )
    shard_assignments = {(row.doc_id, shard) for row in report for shard in row.shards}
    assert {(row.doc_id, row.shard) for row in mixed_rows} == shard_assignments


def test_empty_input_produces_empty_mix(spark):
    docs = make_documents_df(spark, [])
    assert mix_corpus(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_split_quotas_is_exact_with_hypergeometric_variance(spark):
    quotas = {"hot": 20_000, "warm": 9_001, "rare": 3}
    num_shards = 201
    total = sum(quotas.values())
    quotas_df = spark.createDataFrame(quotas.items(), ["source_key", "quota"])
    leaves = split_quotas(
        quotas_df, total, num_shards, MixSettings(fan_out=6)
    ).collect()
    for source, quota in quotas.items():
        block_ranges = (
            range(row.first, row.first + row.quota)
            for row in leaves
            if row.source_key == source
        )
        assert sorted(block for blocks in block_ranges for block in blocks) == list(
            range(quota)
        )
    shard_sizes = Counter()
    for row in leaves:
        shard_sizes[row.shard] += row.quota
    assert shard_sizes.keys() == set(range(num_shards)) and set(
        shard_sizes.values()
    ) == {144, 145}
    share = quotas["hot"] / total
    variance = pvariance([row.quota for row in leaves if row.source_key == "hot"])
    assert variance == pytest.approx(total / num_shards * share * (1 - share), rel=0.3)
