"""Prune buckets inflated by boilerplate without losing any near-duplicate edges.

Texts that share a long passage or template land in the same bucket even if they are not near
duplicates, and comparing all pairs takes quadratic time. Counting their shingles takes linear time
and gives a guaranteed upper bound on similarity. Of a node's ``W`` shingles, let ``S`` also occur
in another component and the remaining ``P`` be exclusive. Its similarity to a node of another
component with ``Q`` exclusive shingles is then at most ``S / (W + Q)``. Therefore:

- If ``S / W`` is below the threshold, the node has no undiscovered edges and can be dropped.
- If ``S / (W + P)`` is below the threshold, the node is *distant*: it can only match a node with
  fewer exclusive shingles. Two distant nodes therefore never match each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardcast.llm.dart_minhash import build_shingle_sets
from boardcast.llm.texts import rechunk_batches
from boardcast.operators.joins import salted_join
from boardcast.sources.steps import MaterializedStep

# Group ID shared by all distant nodes. Node IDs are non-negative, so it cannot collide.
DISTANT_GROUP = -1
NODE_SHINGLE_SCHEMA = "node long, root long, shingle long, weight long"


def _explode_shingles(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], size)
        yield (
            batch.select(["node", "root"])
            .take(shingle_sets.rows)
            .append_column("shingle", pa.array(shingle_sets.elements.view(np.int64)))
            .append_column("weight", pa.array(shingle_sets.weights))
        )


def prune_bucket_members(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the ``members`` that could match another component, with a group ID in ``party``.

    ``members`` has the columns ``bucket``, ``node``, ``root`` (the component ID) and ``shingles``
    (the shingle count). ``texts`` maps each node to its ``text``. Members with the same ``party``
    do not need to be compared.
    """
    nodes = members.select("node", "root").distinct().join(texts, "node")
    node_shingles = MaterializedStep(
        nodes.mapInArrow(partial(_explode_shingles, shingle_words), NODE_SHINGLE_SCHEMA)
    )
    shared_shingles = MaterializedStep(
        node_shingles.rows.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("is_common"))
        .filter("is_common")
        .select("shingle")
    )
    shared_counts = (
        salted_join(node_shingles.rows, shared_shingles.rows, "shingle", "inner")
        .groupBy("node")
        .agg(F.sum("weight").alias("shared"))
    )
    shared, total = F.col("shared"), F.col("shingles")
    group_id = F.when(
        shared / (2 * total - shared) < threshold, DISTANT_GROUP
    ).otherwise(F.col("root"))
    candidates = MaterializedStep(
        members.join(shared_counts, "node")
        .filter(shared / total >= threshold)
        .select("bucket", "node", "root", "shingles", group_id.alias("party"))
    )
    node_shingles.drop()
    shared_shingles.drop()
    return candidates.rows
