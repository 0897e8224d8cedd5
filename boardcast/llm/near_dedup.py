"""Near-duplicate clustering with locality-sensitive hashing (LSH) of DartMinHash signatures.

Documents with identical shingles collapse into one *node*. Nodes whose signatures match in a band
share a *bucket*, and two nodes in a bucket get an edge if their exact similarity meets the
threshold. Clusters are the connected components, found without comparing every pair in a bucket:

1. Compare every node with one pivot per bucket. This resolves buckets of true near-duplicates.
2. Prune buckets that are still oversized using exact bounds (:mod:`boardcast.llm.crowds`). This
   resolves buckets of texts that only share boilerplate.
3. Split the remaining members into groups (the ``party`` column) with no edges left to find within
   a group. Compare members outside a bucket's largest group with all other members, in tiles of
   bounded size that return only the edges needed for connectivity.

Bucket size is never capped, so the clusters match those of an all-pairs comparison in each bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import combine_hashes, mix_hash
from boardcast.llm.components import connected_components
from boardcast.llm.crowds import prune_bucket_members
from boardcast.llm.dart_minhash import (
    WeightedSets,
    compute_dart_signatures,
    paired_similarities,
    build_shingle_sets,
    similarity_matrix,
)
from boardcast.llm.documents import (
    DOC_KEY,
    key_columns,
    select_keyed_texts,
    with_struct_fields,
)
from boardcast.llm.texts import (
    iter_chunk_slices,
    build_list_array,
    bind_group_function,
    make_text_udf,
)
from boardcast.operators.joins import salted_join
from boardcast.sources.steps import MaterializedStep


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    Near-duplicates have a weighted Jaccard similarity of at least ``threshold``. With the default
    bands, the false negative rate for a pair exactly at the threshold is 1 in 17,000.

    Each side of a tile is a chunk of about ``tile_shingles`` shingles and at most about
    ``tile_nodes`` nodes. A bucket is pruned first if the members outside its largest group fill
    more than ``crowd_chunks`` chunks. These three settings affect performance, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    tile_nodes: int = 512
    tile_shingles: int = 2**18
    crowd_chunks: int = 4


def _compute_sketches(settings: NearDedupSettings, texts: pa.Array) -> pa.Array:
    """Return each text's 128-bit shingle fingerprint, shingle count and LSH buckets."""
    shingle_sets = build_shingle_sets(texts, settings.shingle_words)
    hashes = combine_hashes(shingle_sets.elements, shingle_sets.weights)
    row_starts = np.searchsorted(shingle_sets.rows, range(shingle_sets.count))
    fingerprints = np.stack(
        [np.add.reduceat(h, row_starts) for h in (hashes, mix_hash(hashes))], axis=1
    )
    signatures = compute_dart_signatures(
        shingle_sets, settings.bands * settings.band_rows
    )
    buckets = np.tile(np.arange(settings.bands, dtype=np.uint64), shingle_sets.count)
    for band_row in signatures.reshape(-1, settings.band_rows).T:
        buckets = combine_hashes(buckets, band_row)
    fields = {
        "content": pa.array([row.tobytes().hex() for row in fingerprints], pa.string()),
        "shingles": shingle_sets.totals.astype(np.int64),
        "buckets": build_list_array(
            np.arange(shingle_sets.count + 1) * settings.bands, buckets.view(np.int64)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_similarities(size: int, left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        paired_similarities(
            build_shingle_sets(left, size), build_shingle_sets(right, size)
        )
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain two or more nodes."""
    members = nodes.select(
        "node", "doc", "shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return salted_join(members, shared_buckets.hint("shuffle_hash"), "bucket", "inner")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    size_cols = ("shingles", "pivot_shingles")
    pairs = members.filter(
        F.least(*size_cols) / F.greatest(*size_cols) >= settings.threshold
    )
    pairs = MaterializedStep(pairs.select("node", "pivot").distinct()).rows
    similarity_udf = make_text_udf(
        lambda: partial(_compute_similarities, settings.shingle_words), "double"
    )
    return (
        salted_join(pairs, texts.toDF("pivot", "pivot_text"), "pivot", "inner")
        .join(texts, "node")
        .filter(similarity_udf("text", "pivot_text") >= settings.threshold)
        .select("node", "pivot")
    )


def _find_unresolved_members(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the members of buckets with multiple groups, along with each bucket's chunk counts.

    ``main`` is the bucket's largest group. ``main_chunks`` is the number of chunks for that group,
    and ``stray_chunks`` the number for all other members.
    """
    node_cost = F.greatest(
        "shingles", F.lit(settings.tile_shingles // settings.tile_nodes)
    )
    buckets = (
        members.groupBy("bucket", "party")
        .agg(
            F.sum(node_cost).alias("load"), F.bit_xor(F.xxhash64("node")).alias("cast")
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "party"))["party"].alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / settings.tile_shingles).alias(
                "stray_chunks"
            ),
            F.ceil(F.max("load") / settings.tile_shingles).alias("main_chunks"),
            F.bit_xor("cast").alias("cast"),
        )
        .filter(F.col("stray_chunks") > 0)
    )
    # Buckets from different bands often have identical members, so deduplicate by membership hash.
    unique_buckets = buckets.groupBy("cast").agg(
        F.min(F.struct(*buckets.columns)).alias("first")
    )
    return salted_join(members, unique_buckets.select("first.*"), "bucket", "inner")


def _select_candidates(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the members that still need comparing, starting with one group per component."""
    root = F.coalesce("root", "node")
    grouped = MaterializedStep(
        members.filter(F.col("size") > 2)
        .join(roots, "node", "left")
        .select("bucket", "node", root.alias("root"), "shingles", root.alias("party"))
    )
    is_oversized = F.col("stray_chunks") > settings.crowd_chunks
    unresolved = MaterializedStep(
        _find_unresolved_members(grouped.rows, settings),
        crowded=F.count_if(is_oversized),
    )
    grouped.drop()
    if not unresolved.totals["crowded"]:
        return unresolved.rows
    oversized = unresolved.rows.filter(is_oversized)
    remaining = prune_bucket_members(
        oversized, texts, settings.shingle_words, settings.threshold
    )
    return unresolved.rows.filter(~is_oversized).unionByName(
        _find_unresolved_members(remaining, settings)
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root`` once for every ``tile`` it must be compared in."""
    minor_chunks = F.col("stray_chunks")
    main_chunks = F.col("main_chunks")
    node_hash = F.xxhash64("node")
    is_minor = F.col("party") != F.col("main")
    # Hash-partition each bucket: minor groups fill the first chunks and the main group the rest.
    chunk = F.when(is_minor, F.pmod(node_hash, minor_chunks)).otherwise(
        minor_chunks + F.pmod(node_hash, main_chunks)
    )
    partner_chunks = F.sequence(
        F.lit(0),
        F.when(is_minor, minor_chunks + main_chunks).otherwise(minor_chunks) - 1,
    )
    tile = F.array(
        "bucket", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return candidates.withColumns(
        {"chunk": chunk, "partner": F.explode(partner_chunks)}
    ).select(F.xxhash64(tile).alias("tile"), "node", "root")


def _find_tile_edges(settings: NearDedupSettings, tile: pa.Table) -> pa.Table:
    """Return edges that connect all near-duplicates in the tile, at most one per node."""
    texts = tile["text"].combine_chunks()
    chunks = [
        (build_shingle_sets(texts[rows], settings.shingle_words), rows)
        for rows in iter_chunk_slices(texts)
    ]
    columns = zip(
        *(
            (sets.rows + rows.start, sets.elements, sets.weights)
            for sets, rows in chunks
        )
    )
    adjacency = similarity_matrix(
        WeightedSets(len(tile), *map(np.concatenate, columns))
    )
    adjacency = adjacency >= settings.threshold
    labels, prev_labels = np.arange(len(tile)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        min_labels = np.where(adjacency, labels, len(tile)).min(axis=1)
        labels = min_labels[min_labels]
    relabeled = np.flatnonzero(labels != np.arange(len(tile)))
    roots = tile["root"]
    return pa.table(
        {"node": roots.take(relabeled), "root": roots.take(labels[relabeled])}
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    collisions = MaterializedStep(_find_bucket_collisions(nodes))
    pivot = F.min(F.struct("doc", "node", "shingles"))
    pivots = collisions.rows.groupBy("bucket").agg(
        pivot["node"].alias("pivot"), pivot["shingles"].alias("pivot_shingles")
    )
    non_pivots = MaterializedStep(
        salted_join(collisions.rows, pivots, "bucket", "inner").filter(
            F.col("node") != F.col("pivot")
        )
    )
    node_keys = nodes.join(collisions.rows.select("node").distinct(), "node").select(
        "node", *DOC_KEY
    )
    node_texts = MaterializedStep(
        texts.join(node_keys.hint("shuffle_hash"), list(DOC_KEY)).select("node", "text")
    )
    roots = connected_components(
        _find_pivot_edges(non_pivots.rows, node_texts.rows, settings)
    )
    tile_edges = MaterializedStep(
        _assign_tiles(
            _select_candidates(non_pivots.rows, roots, node_texts.rows, settings)
        )
        .join(node_texts.rows, "node")
        .groupBy("tile")
        .applyInArrow(
            bind_group_function(_find_tile_edges, settings), "node long, root long"
        )
        .filter(F.col("node") != F.col("root"))
    )
    for step in (collisions, non_pivots, node_texts):
        step.drop()
    return (
        connected_components(roots.union(tile_edges.rows))
        if tile_edges.count
        else roots
    )


def _cluster_documents(
    docs: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, bool]:
    """Return the cluster assignments and whether any document key is duplicated.

    Each row has its own key and id, plus those of its cluster's representative in ``first``.
    """
    sketch_udf = make_text_udf(
        lambda: partial(_compute_sketches, settings),
        "content string, shingles long, buckets array<long>",
    )
    keyed_docs = docs.select(*key_columns(), "doc_id", "text")
    sketches = MaterializedStep(
        with_struct_fields(keyed_docs, sketch_udf("text")).drop("text")
    ).rows
    has_duplicate_keys = (
        sketches.groupBy(*DOC_KEY).count().filter(F.col("count") > 1).count() > 0
    )
    nodes = MaterializedStep(
        sketches.groupBy("content")
        .agg(F.min(F.struct(*DOC_KEY, "doc_id", "shingles", "buckets")).alias("first"))
        .select("content", "first.*", F.monotonically_increasing_id().alias("node"))
    ).rows
    texts = select_keyed_texts(docs)
    roots = _find_component_roots(
        texts.distinct() if has_duplicate_keys else texts, nodes, settings
    )
    node_roots = MaterializedStep(
        nodes.join(roots, "node", "left").select(
            "content",
            F.coalesce("root", "node").alias("root"),
            F.struct(*DOC_KEY, "doc_id").alias("own"),
        )
    ).rows
    representatives = node_roots.groupBy("root").agg(F.min("own").alias("first"))
    content_lookup = salted_join(node_roots, representatives, "root").select(
        "content", "first"
    )
    clusters = salted_join(
        sketches.select(*DOC_KEY, "doc_id", "content"), content_lookup, "content"
    )
    return clusters, has_duplicate_keys


def find_near_duplicate_clusters(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts shorter than one shingle match only texts with the same words, and all null and blank
    texts form one cluster. Null ids sort last. Duplicate rows get the same result, other columns
    are ignored, and empty input returns no rows.
    """
    clusters, _ = _cluster_documents(docs, settings)
    is_kept = F.col("first").dropFields("doc_id") == F.struct(*DOC_KEY)
    return clusters.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one unchanged row per cluster, the one with the smallest id.

    See :func:`find_near_duplicate_clusters` for how rows are clustered.
    """
    clusters, has_duplicate_keys = _cluster_documents(docs, settings)
    kept_keys = MaterializedStep(
        clusters.select(*(f"first.{name}" for name in DOC_KEY)).distinct()
    ).rows
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("row"))
    keyed_docs = (
        keyed_docs.dropDuplicates(list(DOC_KEY)) if has_duplicate_keys else keyed_docs
    )
    return keyed_docs.join(
        kept_keys.hint("shuffle_hash"), list(DOC_KEY), "left_semi"
    ).select("row.*")
