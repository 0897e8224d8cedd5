"""Quality rules: two fixed thresholds, then robust outlier detection per language and source.

Text statistics vary between sources, and low-quality documents distort ordinary means. A minimum
covariance determinant (MCD) estimate is therefore fitted for each language and source, and a
document is rejected if its Mahalanobis distance from that estimate is too large.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import (
    span_coverage_mask,
    dense_ranks,
    group_sums,
    counts_to_offsets,
)
from boardcast.llm.documents import with_struct_fields
from boardcast.llm.robust_covariance import (
    CovarianceSettings,
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from boardcast.llm.texts import Texts, make_text_udf
from boardcast.operators.joins import lookup_join
from boardcast.sources.steps import MaterializedStep

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Minimum standard deviation assumed for ordinary prose, per feature of _build_outlier_features.
MIN_STD_DEVIATIONS = (0.08, 0.04, 0.15, 0.15, 0.04)


@dataclass(frozen=True)
class RuleSettings:
    """The fixed thresholds and the outlier test's false positive rate under a normal distribution.

    A source with fewer than ``least_group_rows`` documents in a language falls back to the
    language-level estimate. If the language also has too few, only the fixed thresholds apply.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    false_alarm_share: float = 1e-4
    least_group_rows: int = 30
    covariance: CovarianceSettings = CovarianceSettings(MIN_STD_DEVIATIONS)


def _byte_membership_mask(data: np.ndarray, byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def _factorize_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and dictionary code of each non-blank part."""
    values = parts.flatten()
    non_blank = pc.binary_length(values).to_numpy() > 0
    non_blank &= ~pc.ascii_is_space(values).to_numpy(zero_copy_only=False)
    codes = values.dictionary_encode().indices.to_numpy()
    return parts.value_parent_indices().to_numpy()[non_blank], codes[non_blank]


def _count(column: pa.Array) -> pa.Array:
    column, n_rows = column.fill_null(""), len(column)
    data, offsets = Texts.of(column)

    word_rows, words = _factorize_parts(pc.ascii_split_whitespace(column))
    n_words = np.bincount(word_rows, minlength=n_rows)
    starts = np.flatnonzero(
        word_rows[: 1 - REPEAT_WINDOW] == word_rows[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = dense_ranks(
        [word_rows[starts], *(words[starts + i] for i in range(REPEAT_WINDOW))]
    )
    repeats = starts[np.bincount(ngram_ids)[ngram_ids] > 1]

    line_rows, lines = _factorize_parts(pc.split_pattern(column, "\n"))
    n_lines = np.bincount(line_rows, minlength=n_rows)
    n_distinct_lines = np.bincount(
        np.unique(line_rows << 32 | lines) >> 32, minlength=n_rows
    )

    counts = [
        n_words,
        group_sums(
            ~_byte_membership_mask(data, WHITE_SPACE + bytes(range(0x80, 0xC0))),
            offsets,
        ),
        group_sums(_byte_membership_mask(data, SYMBOLS), offsets),
        n_lines - n_distinct_lines,
        group_sums(
            span_coverage_mask(repeats, repeats + REPEAT_WINDOW, len(words)),
            counts_to_offsets(n_words),
        ),
        n_lines,
        group_sums(_byte_membership_mask(data, range(ord("A"), ord("Z") + 1)), offsets),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text. All are 0 for a null text.

    In order, they count words, code points in words, characters in ``SYMBOLS``, duplicates of an
    earlier line, words covered by a repeated word trigram, lines, and ASCII uppercase letters.
    Blank lines are not counted.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(docs, make_text_udf(lambda: _count, schema)("text"))


def _build_outlier_features() -> Column:
    """Build a feature vector of variance-stabilised ratios.

    Length is excluded because a long document is not necessarily low quality.
    """

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return F.array(
        F.log1p(ratio("word_chars", "n_words")),
        F.sqrt(ratio("n_symbols", "word_chars")),
        F.sqrt(ratio("n_dup_lines", "n_lines")),
        F.sqrt(ratio("n_repeat_words", "n_words")),
        F.sqrt(ratio("n_capitals", "word_chars")),
    )


def apply_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags rows that violate a fixed threshold, as null and empty texts always do.
    The estimates are fitted on the remaining documents. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result. ``distance`` is null when no
    estimate is available. Other columns are ignored, and empty input returns no rows.
    """
    base_failed = (F.col("n_words") < settings.least_words) | (
        100 * F.col("n_repeat_words") > settings.most_repeat_percent * F.col("n_words")
    )
    doc_stats = MaterializedStep(
        with_text_statistics(docs.select("doc_id", "lang", "source", "text")).select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            _build_outlier_features().alias("vector"),
            F.to_json(F.array("lang", "source")).alias("own"),
            F.to_json(F.array("lang")).alias("wider"),
        )
    ).rows
    vectors = doc_stats.filter(~F.col("base_failed")).select(
        F.explode(F.array("own", "wider")).alias("group"), "vector"
    )
    estimates = (
        fit_robust_estimates(vectors, settings.covariance)
        .filter(F.col("size") >= settings.least_group_rows)
        .select("group", F.struct("center", "whitening"))
    )
    source_groups = doc_stats.select("own", "wider").distinct()
    for join_key in ("own", "wider"):
        source_groups = lookup_join(
            source_groups, estimates.toDF(join_key, f"{join_key}_estimate"), join_key
        )
    source_estimates = source_groups.select(
        "own", F.coalesce("own_estimate", "wider_estimate").alias("estimate")
    )

    dimensions = len(MIN_STD_DEVIATIONS)
    max_distance = (
        chi_square_quantile(1 - settings.false_alarm_share, dimensions) ** 0.5
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return (
        lookup_join(doc_stats, source_estimates, "own")
        .select("*", "estimate.*")
        .withColumn("distance", F.sqrt(squared_mahalanobis_distance(dimensions)))
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", is_kept.alias("kept"), "distance"
        )
    )
