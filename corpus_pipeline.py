"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the output of the previous stage and fits any models it needs on that data.
All but the last preserve their input columns, including extra ones, and empty input produces
empty output. Every result is materialized as Parquet in the shared folder, so losing an
executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.columns import unique_column_name
from takerate.llm.decontamination import drop_contaminated
from takerate.llm.jaccard.join import JaccardJoin
from takerate.llm.language_id import fit_language_filters, filter_identified_languages
from takerate.llm.pii.detection import fit_pii_models, redact_pii
from takerate.llm.queries import build_packed_pieces
from takerate.session import materialize
from takerate.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no labelled language.

    A null or incorrect ``lang`` does not cause a document to be dropped.
    """
    return filter_identified_languages(docs, fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Texts with no words are kept."""
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type and recompute ``n_chars``. Rows without PII are unchanged."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_pii(
        docs.withColumn(original_col, F.col("text")), fit_pii_models(docs)
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into evenly mixed sequences and return the pieces with their token ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
