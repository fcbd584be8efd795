"""Queries that run each operator on a full source table with its production settings.

Results are flat and compact, with counts and digests instead of arrays, so that runs are easy to
store and compare. Call the operators directly to get the spans, passages and token ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.chat import format_conversations
from takerate.llm.decontamination import with_contamination
from takerate.llm.html_extraction import extract_main_text
from takerate.llm.jaccard.join import JaccardJoin
from takerate.llm.language_id import fit_language_filters, with_language
from takerate.llm.lm_scoring import score_texts
from takerate.llm.neighbours import nearest_neighbours
from takerate.llm.packing import pack_documents
from takerate.llm.pii.detection import fit_pii_models, with_pii
from takerate.llm.pii.labelers import PII_PATTERNS
from takerate.llm.secret_scan import BASE_RULES, with_secrets
from takerate.sources.tables import read_table

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of another, with their loss spans."""
    rendered = format_conversations(read_table(spark, source, "conversations"))
    return rendered.withColumn(
        "loss_spans", _format_spans(F.col("loss_spans"), ["start", "end"])
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, source, "documents")).groups()


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = F.col("found.item_ids")
    return with_contamination(docs, items, output="found").select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, source, "pages"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model trained with one seventh of them held out."""
    return score_texts(read_table(spark, source, "documents"), held_out=_is_held_out(7))


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the credentials in each document. Counts and digest cover the three base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    annotated_docs = with_secrets(
        read_table(spark, source, "documents"), output="spans"
    )
    return _build_span_report(
        annotated_docs, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language using filters fitted with one quarter of them held out."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return with_language(docs, filters, output="found").select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's positions in 2048-token sequences that share one source mixture."""
    return build_packed_pieces(read_table(spark, source, "documents")).drop("ids")


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII in each document. Counts and digest cover the ``is_certain`` spans."""
    docs = read_table(spark, source, "documents")
    kinds = [spec.kind for spec in PII_PATTERNS if spec.is_certain]
    annotated_docs = with_pii(docs, fit_pii_models(docs), output="spans")
    return _build_span_report(
        annotated_docs, F.filter("spans", lambda span: span["is_certain"]), kinds
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into pieces with their token ids and a checksum of those ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = pack_documents(docs, tokenizer_path, end_id=END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row hashes to the third fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _build_span_report(
    annotated_docs: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    fields = ["kind", "start", "end"]
    return annotated_docs.select("doc_id", "spans", base_spans.alias("base")).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(_format_spans(F.col("base"), fields), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), fields).alias("spans"),
    )


def _format_spans(spans: Column, fields: Sequence[str]) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
