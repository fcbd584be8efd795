"""Tests for the corpus pipeline and table-level queries. The email address is synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from takerate import cli
from takerate.crosscheck import get_query_sql
from takerate.llm import queries
from takerate.llm.__main__ import COMMANDS, main
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import random_text, table
from tests.llm.test_packing import unpack_token_ids, get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = ("documents", "benchmark", "pages", "embeddings", "conversations")
QUERIES = [*COMMANDS, corpus_pipeline.run]


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, make_docs, tmp_path, monkeypatch
):
    rng = random.Random(15)
    clean_texts = [random_text(rng, 150) for _ in range(8)]
    benchmark_text = random_text(rng, 14)
    texts = [*clean_texts, "kalo mira ann@example.com tesu", None, "12345"]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} kalo",
        f"{random_text(rng, 40)} {benchmark_text.upper()}",
    ]
    rows = [
        (n, text, "xx" if n % 4 else None, None, None) for n, text in enumerate(texts)
    ]
    docs = make_docs([*rows, rows[2]], DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    packing_inputs = []

    def spy_pack_sequences(spark, docs, source):
        packing_inputs.append(docs)
        return corpus_pipeline.pack_sequences(spark, docs, source)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:4], ("", spy_pack_sequences)],
    )
    tokens_by_doc = defaultdict(list)
    for segment in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = dict(enumerate([*clean_texts, "kalo mira [EMAIL] tesu"]))
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in tokens_by_doc.items()
    } == expected
    assert packing_inputs[0].dtypes == docs.dtypes
    assert {(row.n_chars, row.pii) for row in packing_inputs[0].collect()} == {
        (None, "mine"),
        (len(expected[8]), "mine"),
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result(spark, data_dir, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir}/sf0.001/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    source = f"{data_dir}/sf0.001"
    assert_same_table(query(spark, source), run_sql(source, get_query_sql(query)))


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    labels_df = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.predicted_languages(spark, source)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert held_out_df.agg(F.avg(is_correct)).first()[0] > 0.97


def test_cli_runs_query_and_saves_result(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    page = (
        1,
        "https://example.com/a",
        "<nav>Home</nav><article><p>Fish &amp; chips</p></article>",
    )
    pages_df = table(spark, [page], "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    main(["page_texts", str(tmp_path), "--save-to", target])

    assert (
        spark.read.parquet(f"{target}/page_texts.parquet").first().text
        == "Fish & chips"
    )
