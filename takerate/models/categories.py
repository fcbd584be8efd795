"""Predict a listing's category from its description.

The classifier is a sparse naive Bayes on word presence. A word's weight for a category is its log
lift: the log of its observed count over the count expected by chance. Low-lift pairs are pruned,
which drops words common to all descriptions and keeps the scoring join small. The vocabulary is
stored in a DataFrame, so it scales with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.operators.joins import skew_join
from takerate.operators.keyed import most_frequent
from takerate.operators.mapping import deduplicate_sheet
from takerate.session import checkpoint
from takerate.sources.tables import read_tables

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MIN_LIFT = 1.3
# Hold out one in every N labelled cards to evaluate the classifier.
TEST_SPLIT_MODULUS = 5


def classify_card_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the known and predicted category of every card that has a description.

    The known category is the most frequent one on the card's lines. ``card_set`` is ``train`` for
    training cards, ``test`` for held-out cards and ``unlabelled`` if no line has a category yet.
    """
    cards, operations = read_tables(spark, source, "cards", "operations")
    labels = (
        operations.filter((F.col("nm_id") != "") & (F.col("subject_name") != ""))
        .groupBy(F.col("nm_id").alias("nmid"), "subject_name")
        .count()
        .groupBy("nmid")
        .agg(most_frequent("subject_name", "count").alias("category"))
    )
    cards = cards.withColumn("is_held_out", F.col("row_id") % TEST_SPLIT_MODULUS == 0)
    card_set = (
        F.when(F.isnull("category"), "unlabelled")
        .when(F.col("is_held_out"), "test")
        .otherwise("train")
    )
    documents = checkpoint(
        deduplicate_sheet(cards, "nmid", "is_held_out", "description")
        .filter((F.col("nmid") != "") & (F.col("description") != ""))
        .join(labels, "nmid", "left")
        .withColumns(
            {"card_set": card_set, "words": extract_distinct_words("description")}
        )
        .select("nmid", "card_set", "category", "words")
    )
    model = CategoryModel.fit(documents.filter(F.col("card_set") == "train"))
    return model.predict(documents).select(
        "nmid",
        "card_set",
        F.col("category").alias("known_category"),
        "predicted_category",
    )


def extract_distinct_words(text_col: str) -> Column:
    """Extract the distinct, case-folded words from a text column."""
    # Uppercase first because some letters have two lowercase forms.
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.upper(text_col)), F.lit(WORD_PATTERN), 0)
    )


@dataclass(frozen=True)
class CategoryModel:
    """Per-category word weights, with a majority-class fallback for texts that match no word."""

    evidence: DataFrame
    largest_category: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> CategoryModel:
        """Fit the model on a DataFrame with ``category`` and ``words`` columns."""
        category_stats = checkpoint(
            train_df.groupBy("category").agg(
                F.count("*").alias("n_cards"), F.sum(F.size("words")).alias("n_words")
            )
        )
        largest_category, total_words = category_stats.agg(
            most_frequent("category", "n_cards"), F.sum("n_words")
        ).first()
        words = train_df.select("category", F.explode("words").alias("word"))
        pair_counts = words.groupBy("word", "category").count()
        word_counts = pair_counts.groupBy("word").agg(F.sum("count").alias("n_uses"))

        expected_count = F.col("n_uses") * (F.col("n_words") / F.lit(total_words))
        lift = (F.col("count") + 1) / (expected_count + 1)
        word_weights = (
            skew_join(
                skew_join(pair_counts, word_counts, ["word"]),
                category_stats,
                ["category"],
            )
            .filter(lift > MIN_LIFT)
            .withColumns(
                {
                    "weight": _fixed_point_log(lift),
                    "prior": _fixed_point_log(F.col("n_cards")),
                }
            )
            .select("word", "category", "weight", "prior")
        )
        return cls(word_weights, largest_category)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to a DataFrame with ``nmid`` and ``words`` columns."""
        words = documents.select("nmid", F.explode("words").alias("word"))
        top_categories = (
            skew_join(words, self.evidence, ["word"])
            .groupBy("nmid", "category")
            .agg((F.sum("weight") + F.max("prior")).alias("score"))
            .groupBy("nmid")
            .agg(most_frequent("category", "score").alias("winner"))
        )
        predicted = F.coalesce("winner", F.lit(self.largest_category)).alias(
            "predicted_category"
        )
        return documents.join(top_categories, "nmid", "left").select(
            *documents.columns, predicted
        )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as an integer, so that sums are order-independent."""
    return (F.ln(value) * 1e6).cast("bigint")
