"""Exact, reproducible stratified sampling and splitting of training rows by ``is_late``."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.operators.ordering import with_row_number

SEED = 42
TEST_FRACTION = Fraction(1, 5)
MIN_FOLDS = 2
MAX_FOLDS = 5
# Default cap on the number of labelled rows used to fit a classifier.
MAX_TRAINING_ROWS = 1_000_000
# Number of leading hash bits used to bucket the rows of each label.
HASH_BUCKET_BITS = 10


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per class."""

    on_time: int
    late: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassBalance":
        """Count the rows of each class in a DataFrame."""
        label = F.col("is_late")
        return cls(*rows.agg(F.count_if(label == 0), F.count_if(label == 1)).first())

    def __sub__(self, other: "ClassBalance") -> "ClassBalance":
        return ClassBalance(self.on_time - other.on_time, self.late - other.late)

    @property
    def total(self) -> int:
        """Total row count."""
        return self.on_time + self.late

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.on_time > 0 and self.late > 0

    @property
    def fold_count(self) -> int:
        """Number of calibration folds: the smallest non-empty class size, clamped to the limits."""
        minority_count = min(self.on_time, self.late) or self.total
        return min(max(minority_count, MIN_FOLDS), MAX_FOLDS)

    def share(self, fraction: Fraction) -> "ClassBalance":
        """Return proportional class counts for a fraction of the rows, rounding the total up."""
        sample_size = math.ceil(self.total * fraction)
        late_count = (
            round(Fraction(sample_size * self.late, self.total)) if sample_size else 0
        )
        return ClassBalance(sample_size - late_count, late_count)

    def of_own_label(self) -> Column:
        """Return a column holding the count for each row's class."""
        return (
            F.when(F.col("is_late") == 1, self.late)
            .otherwise(self.on_time)
            .cast("long")
        )

    def weight(self) -> Column:
        """Return balanced row weights that sum to the row count, with equal totals per class."""
        return F.try_divide(
            F.lit(self.total), self.of_own_label() * (2 if self.has_both else 1)
        )


@dataclass(frozen=True)
class Split:
    """Rows with their ``split`` assignment and, in the train split, their ``fold``."""

    rows: DataFrame
    balance: ClassBalance
    train_balance: ClassBalance

    @property
    def train(self) -> DataFrame:
        """The rows of the train split."""
        return self.rows.filter(F.col("split") == "train")


def held_out(rows: DataFrame) -> DataFrame:
    """Return the rows of the test split."""
    return rows.filter(F.col("split") == "test")


def _random_sort_key(seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), "task_id").alias("draw"), "task_id")


def _rank_within_label(rows: DataFrame, seed: int) -> DataFrame:
    return with_row_number(
        rows, "_place", [_random_sort_key(seed)["draw"], "task_id"], ["is_late"]
    )


def _find_cutoff_buckets(
    rows: DataFrame, quota: ClassBalance, seed: int
) -> tuple[DataFrame, ClassBalance]:
    """Return the ids in the hash bucket where each label's quota ends, and the remaining quota."""
    bucket = F.shiftright(_random_sort_key(seed)["draw"], 64 - HASH_BUCKET_BITS)
    count_exprs = (F.count_if(F.col("is_late") == label) for label in (0, 1))
    bucket_counts = sorted(rows.groupBy(bucket).agg(*count_exprs).collect())
    in_cutoff_bucket = F.lit(False)
    remaining = [quota.on_time, quota.late]
    for label in (0, 1):
        for bucket_id, *label_counts in bucket_counts:
            if remaining[label] <= label_counts[label]:
                in_cutoff_bucket |= (F.col("is_late") == label) & (bucket == bucket_id)
                break
            remaining[label] -= label_counts[label]
    return rows.select("task_id", "is_late").filter(in_cutoff_bucket), ClassBalance(
        *remaining
    )


def _is_within_quota(rows: DataFrame, quota: ClassBalance, seed: int) -> Column:
    """Return a predicate matching the first ``quota`` rows of each label in hash order.

    Only the ids in the cutoff buckets are sorted.
    """
    candidates_df, remaining = _find_cutoff_buckets(rows, quota, seed)
    ranked_df = _rank_within_label(candidates_df, seed)
    cutoffs_df = ranked_df.filter(F.col("_place") == remaining.of_own_label()).select(
        "is_late", _random_sort_key(seed)
    )
    is_selected = F.lit(False)
    for label, cutoff in cutoffs_df.collect():
        upper_bound = F.struct(
            *(F.lit(cutoff[name]).cast("long").alias(name) for name in cutoff.asDict())
        )
        is_selected |= (F.col("is_late") == label) & (
            _random_sort_key(seed) <= upper_bound
        )
    return is_selected


def stratified_sample(
    rows: DataFrame, balance: ClassBalance, count: int, seed: int = SEED
) -> DataFrame:
    """Return a seeded stratified sample of ``count`` rows, or all rows if there are fewer."""
    if balance.total <= count:
        return rows
    return rows.filter(
        _is_within_quota(rows, balance.share(Fraction(count, balance.total)), seed)
    )


def split_train_test(
    rows: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Split like :func:`stratified_split` without folds, for stored rows too wide to shuffle."""
    balance = ClassBalance.of(rows)
    test_balance = balance.share(test_fraction)
    split = F.when(_is_within_quota(rows, test_balance, seed), "test").otherwise(
        "train"
    )
    return Split(rows.withColumn("split", split), balance, balance - test_balance)


def stratified_split(
    rows: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Randomly hold out an exact fraction of each label and assign the rest to balanced folds.

    Each label's rows are ranked by a seeded hash of ``task_id``, so the split is independent of
    row order and partitioning. The first-ranked rows are held out. The rest are assigned to folds
    round-robin, with the late rows continuing from where the on-time rows ended.
    """
    ranked_df = _rank_within_label(rows, seed)
    balance = ClassBalance.of(ranked_df)
    test_balance = balance.share(test_fraction)
    train_balance = balance - test_balance

    train_rank = F.col("_place") - test_balance.of_own_label()
    train_index = train_rank - 1 + F.col("is_late").cast("long") * train_balance.on_time
    split_cols = {
        "split": F.when(train_rank > 0, "train").otherwise("test"),
        "fold": F.when(train_rank > 0, train_index % train_balance.fold_count).cast(
            "int"
        ),
    }
    return Split(
        ranked_df.withColumns(split_cols).drop("_place"), balance, train_balance
    )


def assign_folds(rows: DataFrame, seed: int = SEED) -> Split:
    """Assign every row to a fold using :func:`stratified_split` with an empty test split."""
    return stratified_split(rows, Fraction(0), seed)
