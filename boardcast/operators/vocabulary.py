"""Vocabulary fitting and TF-IDF encoding of task text. Documents are rows with ``full_text``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardcast.functions.text import terms

VOCABULARY_SIZE = 4000


def compute_term_frequencies(documents: DataFrame) -> DataFrame:
    """Compute each term's total count and document frequency.

    Each document emits its distinct terms followed by all its terms, so one aggregation by term
    produces both counts, and only per-partition totals are shuffled.
    """
    exploded_terms = F.posexplode(F.concat("different", "all")).alias("place", "term")
    terms_df = (
        documents.select(terms(F.col("full_text")).alias("all"))
        .withColumn("different", F.array_distinct("all"))
        .withColumn("different_count", F.size("different"))
        .select("different_count", exploded_terms)
    )
    in_distinct_terms = F.col("place") < F.col("different_count")
    return terms_df.groupBy("term").agg(
        F.count_if(~in_distinct_terms).alias("total_count"),
        F.count_if(in_distinct_terms).alias("doc_count"),
    )


def fit_vocabulary(
    documents: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms, indexed in code point order, with ``idf``."""
    document_count = documents.agg(F.count("*")).scalar()
    top_terms = (
        compute_term_frequencies(documents)
        .orderBy(F.desc("total_count"), "term")
        .limit(vocab_size)
    )
    return top_terms.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "total_count",
        "doc_count",
        (F.log((1 + document_count) / (1 + F.col("doc_count"))) + 1).alias("idf"),
    )


@dataclass(frozen=True)
class TextEncoder:
    """A fitted TF-IDF encoder that transforms documents without a shuffle.

    Both lists are ordered by term index and bounded by the vocabulary size.
    """

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, vocab_size: int = VOCABULARY_SIZE
    ) -> "TextEncoder":
        """Fit the vocabulary and IDF weights on the documents."""
        vocabulary = (
            fit_vocabulary(documents, vocab_size)
            .toArrow()
            .sort_by("term_index")
            .to_pydict()
        )
        return cls(vocabulary["term"], vocabulary["idf"])

    @cached_property
    def _stages(self) -> PipelineModel:
        # Spark rejects an empty vocabulary. Use a space as a placeholder, as no term can match it.
        vocabulary, idf = (self.terms, self.idf) if self.terms else ([" "], [1.0])
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    vocabulary, "_terms", "term_counts"
                ),
                ElementwiseProduct(
                    scalingVec=Vectors.dense(idf),
                    inputCol="term_counts",
                    outputCol="_scaled",
                ),
                Normalizer(inputCol="_scaled", outputCol="term_weights"),
            ]
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the sparse vectors ``term_counts`` and L2-normalized ``term_weights``."""
        tokenized_df = documents.withColumn("_terms", terms(F.col("full_text")))
        return self._stages.transform(tokenized_df).drop("_terms", "_scaled")

    def weights(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row per document and vocabulary term in it, with its count and weight."""
        counts = F.unwrap_udt("term_counts")
        weights = F.unwrap_udt("term_weights")
        entries = F.arrays_zip(counts["indices"], counts["values"], weights["values"])
        all_terms = F.split(F.lit(" ".join(self.terms)), " ")
        return (
            self.transform(documents)
            .select(key, F.inline(entries).alias("term_index", "term_count", "weight"))
            .withColumn("term", F.get(all_terms, F.col("term_index")))
            .withColumn("term_count", F.col("term_count").cast("long"))
        )
