"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _flags_to_spans(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        spans += [(start, start + run_length)] * flag
        start += run_length
    return spans


def without_repeated_bytes(texts, window_size):
    """Remove all duplicated byte windows; return each text's removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + window_size])
        for data in encoded_texts
        for start in _window_starts(data, window_size)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in _window_starts(data, window_size):
            if window_counts[hash(data[start : start + window_size])] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        results.append(
            (
                _flags_to_spans(removal_mask),
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def _window_starts(items, window_size):
    return range(len(items) - window_size + 1)


def without_repeated_words(rows, window_size):
    """Deduplicate word n-grams across (id, text) rows, keeping the first occurrence.

    Returns each row's removed spans and remaining words.
    """
    rows = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_occurrence = {}
    for doc_id, words in rows:
        for start in _window_starts(words, window_size):
            ngram = tuple(words[start : start + window_size])
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, (doc_id, start)), (doc_id, start)
            )
    results = []
    for doc_id, words in rows:
        removal_mask = [0] * len(words)
        for start in _window_starts(words, window_size):
            if first_occurrence[tuple(words[start : start + window_size])] < (
                doc_id,
                start,
            ):
                removal_mask[start : start + window_size] = [1] * window_size
        results.append(
            (
                _flags_to_spans(removal_mask),
                " ".join(
                    word
                    for word, is_removed in zip(words, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def count_shingles(text, shingle_size=5):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in _window_starts(words, shingle_size) or [0]
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def cluster_near_duplicates(rows, threshold=0.8):
    """Map each id to its near-duplicate cluster by comparing all pairs that share a shingle."""
    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    posting_lists = {tuple(doc_ids) for doc_ids in inverted_index.values()}
    candidate_pairs = {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }
    duplicate_pairs = [
        pair
        for pair in candidate_pairs
        if jaccard_similarity(shingles_by_doc[pair[0]], shingles_by_doc[pair[1]])
        >= threshold
    ]
    return find_component_roots(shingles_by_doc, duplicate_pairs)


def compute_text_stats(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_starts = [
        start
        for start in _window_starts(words, 3)
        if trigram_counts[tuple(words[start : start + 3])] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated_starts for offset in range(3)}),
    )


def compute_mix_targets(sizes, weights, budget=1.5, cap=2):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets, remaining_budget, uncapped_sources = (
        {},
        budget * sum(sizes.values()),
        set(sizes),
    )
    while uncapped_sources:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > cap * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: cap * sizes[source] for source in capped_sources}
        remaining_budget, uncapped_sources = (
            remaining_budget - sum(targets[source] for source in capped_sources),
            uncapped_sources - capped_sources,
        )
    return targets


def find_top_k_matches(queries, candidates, k):
    """Return top-k (query id, rank, candidate id, dot product) rows from id-to-vector dicts."""
    rows = []
    for query_id, query in queries.items():
        ranked_candidates = sorted(
            (-sum(left * right for left, right in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, index + 1, vec_id, -neg_score)
            for index, (neg_score, vec_id) in enumerate(ranked_candidates[:k])
        ]
    return sorted(rows)
