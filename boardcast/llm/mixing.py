"""Mix sources according to target weights, using only DataFrame operations.

1. Each source gets a target word count and cycles through its documents in a seeded order until
   the target is met. That stream is split into blocks, and the block count is the source's quota.
2. Quotas are split recursively across the output shards. Each tree node gives its children their
   exact block counts through a multivariate hypergeometric draw, so shards are equal in size and
   have the same composition as under a global shuffle of all blocks.
3. Each shard takes its own range of each source's permuted blocks and shuffles its rows.

Only IDs and sizes are shuffled until the last step, and no source has to fit in a single task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardcast.llm.documents import DOC_KEY, key_columns
from boardcast.llm.texts import word_count
from boardcast.operators.joins import lookup_join
from boardcast.operators.ordering import with_row_number, with_running_totals
from boardcast.sources.steps import MaterializedStep


@dataclass(frozen=True)
class MixSettings:
    """Settings for corpus mixing.

    The mix targets ``budget`` times the corpus word count and includes each document at most
    ``most_epochs`` times.
    """

    budget: float = 1.5
    most_epochs: int = 2
    block_words: int = 4_096
    shard_blocks: int = 1_024
    fewest_shards: int = 16
    fan_out: int = 8
    seed: int = 42


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-")).alias(
        "source_key"
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's keys, ``doc_id``, ``source`` and ``size`` in words in a single scan."""
    size = word_count("text").alias("size")
    return MaterializedStep(
        docs.select(*key_columns(), "doc_id", "source", _source_key(), size)
    ).rows


def assign_cyclic_weights(df: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign weights to sources by cycling through ``pattern`` in code point order, nulls last."""
    sources = df.select("source", _source_key()).distinct()
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return with_row_number(sources, "place", ["source_key"]).select(
        "source", F.get(F.lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` word count by water-filling.

    The budget is split by weight, and any excess over a source's cap is redistributed. With sources
    ordered by when they reach their cap, the words per unit of weight increase with each source
    whose cap is binding and decrease afterwards, so the final rate is the maximum.
    """
    weights_by_source = weights.filter(F.col("weight") > 0).groupBy(_source_key())
    sources = MaterializedStep(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        ),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget = settings.budget * (sources.totals["words"] or 0)
    cap = F.col("source_size") * settings.most_epochs
    weight = F.col("weight")
    running_totals = with_running_totals(
        sources.rows.filter(weight.isNotNull()),
        {"caps": cap, "weights": weight},
        [cap / weight, "source_key"],
    )
    remaining_words = budget - (F.col("caps") - cap)
    remaining_weight = F.lit(sources.totals["weight"]) - (F.col("weights") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(remaining_words / F.greatest(remaining_weight, weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        cap.cast("double"), F.coalesce(weight * words_per_weight, F.lit(0.0))
    )
    return sources.rows.select("source_key", "source_size", target.alias("target"))


def _compute_source_offsets(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Return each non-empty row with its source's size and target and its ``start`` in an epoch."""
    doc_counts = sizes.groupBy("source_key", *DOC_KEY, "size").agg(
        F.count("*").alias("rows")
    )
    total_words = F.col("size") * F.col("rows")
    order_by = [F.xxhash64(*DOC_KEY, F.lit(seed)), *DOC_KEY]
    end_offsets = with_running_totals(
        doc_counts.filter(total_words > 0),
        {"end": total_words},
        order_by,
        ["source_key"],
    )
    starts = F.sequence(F.col("end") - total_words, F.col("end") - 1, F.col("size"))
    offsets = lookup_join(end_offsets, targets, "source_key", "inner").withColumn(
        "start", F.explode(starts)
    )
    return MaterializedStep(offsets).rows


def _assign_copies_to_blocks(offsets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document copy that fits within its source's target, with its block.

    The remaining gap, smaller than one document, is filled with the shortest leftover documents.
    """
    size = F.col("size")
    start = F.col("start")
    columns = ["source_key", *DOC_KEY, "size", "start"]
    epochs = F.explode(F.sequence(F.lit(0), F.lit(settings.most_epochs - 1)))
    candidates = (
        offsets.withColumn("epoch", epochs)
        .filter(F.col("epoch") * F.col("source_size") < F.col("target"))
        .withColumn("start", F.col("epoch") * F.col("source_size") + start)
    )
    fits_target = start + size <= F.col("target")
    gap = F.col("target") - start
    gaps = candidates.filter(~fits_target & (gap > 0)).select("source_key", "start")
    leftovers = lookup_join(
        candidates.filter(~fits_target).drop("start"),
        MaterializedStep(gaps).rows,
        "source_key",
        "inner",
    )
    filler_candidates = MaterializedStep(
        leftovers.filter(size < 2 * gap).select(*columns, "target")
    ).rows
    fillers = (
        with_running_totals(
            filler_candidates, {"end": size}, [size, *DOC_KEY], ["source_key"]
        )
        .withColumn("start", start + F.col("end") - size)
        .filter(size < 2 * gap)
    )
    copies = (
        candidates.filter(fits_target).select(columns).union(fillers.select(columns))
    )
    block = _integer_divide(start, settings.block_words)
    return copies.withColumns(
        {"block": block, "turn": F.xxhash64(*DOC_KEY, start, F.lit(settings.seed))}
    )


def _explode_range(
    df: DataFrame, count_col: str, output_col: str, batch_size: int = 2**16
) -> DataFrame:
    """Explode each row into indices ``[0, count_col)``, distributed across tasks in batches.

    ``count_col`` must be positive.
    """
    last_index = F.col(count_col) - 1
    batches = df.withColumn(
        output_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(batch_size)))
    )
    indices = F.sequence(
        F.col(output_col), F.least(F.col(output_col) + batch_size - 1, last_index)
    )
    return batches.repartition(*batches.columns).withColumn(
        output_col, F.explode(indices)
    )


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, settings: MixSettings
) -> DataFrame:
    """Split each source's block ``quota`` across shards. ``total_blocks`` is the sum of the quotas.

    Each output row assigns a ``shard`` the ``quota`` blocks starting at ``first`` in the source's
    permuted order. A tree node is identified by its first shard. Each node samples without
    replacement: it generates one row (``ball``) per block, labelled by source, shuffles the rows in
    a seeded order and fills its children sequentially. Only the counts pass to the next level.
    """
    nodes = quotas.select(
        *(F.lit(0).cast("long").alias(name) for name in ("shard", "first")),
        "source_key",
        "quota",
    )
    subtree_width = 1
    while subtree_width < num_shards:
        subtree_width *= settings.fan_out
    while subtree_width > 1:
        subtree_width //= settings.fan_out
        sample_key = ["source_key", "ball"]
        order_by = [
            F.xxhash64(
                "shard", *sample_key, F.lit(subtree_width), F.lit(settings.seed)
            ),
            *sample_key,
        ]
        draws = with_row_number(
            _explode_range(nodes, "quota", "ball"), "draw", order_by, ["shard"]
        )
        block_offset = _integer_divide(
            F.col("shard") * total_blocks + num_shards - 1, num_shards
        )
        leaf_shard = _integer_divide(
            (block_offset + F.col("draw") - 1) * num_shards, max(total_blocks, 1)
        )
        sibling_window = Window.partitionBy("shard", "source_key").orderBy("child")
        first_slot = (
            F.col("first") + F.sum("quota").over(sibling_window) - F.col("quota")
        )
        nodes = (
            draws.groupBy(
                "shard",
                "source_key",
                "first",
                (leaf_shard - leaf_shard % subtree_width).alias("child"),
            )
            .agg(F.count("*").alias("quota"))
            .select(
                F.col("child").alias("shard"),
                first_slot.alias("first"),
                "source_key",
                "quota",
            )
        )
    return nodes


def assign_copies_to_shards(
    sizes: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document copy with its ``size``, ``shard`` and sort key (``turn``)."""
    copies = MaterializedStep(
        _assign_copies_to_blocks(
            _compute_source_offsets(sizes, targets, settings.seed), settings
        )
    ).rows
    quotas = MaterializedStep(
        copies.groupBy("source_key").agg((F.max("block") + 1).alias("quota")),
        blocks=F.sum("quota"),
    )
    total_blocks = quotas.totals["blocks"] or 0
    num_shards = max(
        math.ceil(total_blocks / settings.shard_blocks), settings.fewest_shards
    )
    slots = _explode_range(
        split_quotas(quotas.rows, total_blocks, num_shards, settings), "quota", "slot"
    )
    permuted_blocks = with_row_number(
        _explode_range(quotas.rows, "quota", "block").drop("quota"),
        "slot",
        [F.xxhash64("source_key", "block", F.lit(settings.seed)), "block"],
        ["source_key"],
    )
    slots = slots.select(
        "source_key", (F.col("first") + F.col("slot") + 1).alias("slot"), "shard"
    )
    return copies.join(
        permuted_blocks.join(slots, ["source_key", "slot"]), ["source_key", "block"]
    )


def build_mix_report(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Report what :func:`mix_corpus` would sample, without shuffling any text.

    Returns one row per input row with its ``doc_id``, ``size`` and ``source``, that source's
    ``source_size`` and ``target``, the number of words ``taken`` and the ``shards`` containing
    them. Copies are distributed as evenly as possible among duplicate rows.
    """
    sizes = compute_document_sizes(docs)
    targets = compute_source_targets(sizes, weights, settings)
    assignments = (
        assign_copies_to_shards(sizes, targets, settings)
        .groupBy("source_key", *DOC_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("shard")).alias("shards"),
        )
    )
    doc_counts = sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows"))
    copies_per_row = _integer_divide(
        F.coalesce("copies", F.lit(0)) + F.col("row"), F.col("rows")
    )
    return (
        lookup_join(doc_counts, targets, "source_key")
        .join(assignments, ["source_key", *DOC_KEY], "left")
        .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies_per_row * F.col("size")).alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Sample ``docs`` by source weight, repeating rows as needed and shuffling within each ``shard``.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, and sources
    without a positive weight are excluded. Documents are never split, so a source can miss its
    target by at most half a document. Texts without words are skipped, duplicate rows count
    separately, and empty input produces empty output. All columns are preserved, except that an
    existing ``shard`` column is overwritten. The result is deterministic for a given seed,
    regardless of input partitioning.
    """
    sizes = compute_document_sizes(docs)
    copies = assign_copies_to_shards(
        sizes, compute_source_targets(sizes, weights, settings), settings
    )
    keyed_docs = docs.select(_source_key(), *key_columns(), F.struct("*").alias("row"))
    join_keys = ["source_key", *DOC_KEY]
    if not sizes.groupBy(join_keys).count().filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    return (
        keyed_docs.join(MaterializedStep(copies).rows.hint("shuffle_hash"), join_keys)
        .repartition("shard")
        .sortWithinPartitions("shard", "turn")
        .select(F.col("row").withField("shard", F.col("shard")).alias("row"))
        .select("row.*")
    )
