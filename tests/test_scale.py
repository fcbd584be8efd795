"""Tests for cluster behavior not visible in results: query plans, skew and fault tolerance."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from takerate.crosscheck import get_query_sql
from takerate.operators import joins
from takerate.operators.joins import salted_join, skew_join
from takerate.operators.lines import select_priced_sales
from takerate.plans import claims, profitability, reports
from takerate.session import materialize, get_shared_dir, make_scratch_path
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.failing import losing_shuffle_output
from tests.plans import assert_native_equi_joins, count_scans, get_query_plan


def test_filters_are_pushed_down_and_unused_columns_are_pruned(spark, large_source):
    report_df = reports.report_by_barcode(spark, large_source)
    report_df.collect()
    plan = get_query_plan(report_df)

    assert count_scans(report_df, "operations.parquet") == 1
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(rr_dt,\d{4}-\d\d-\d\d\)", plan
    )
    assert re.search(r"PushedFilters:.*In\(supplier_oper_name", plan)
    assert not re.search(r"Condition :.*RLIKE", plan)
    for unused_column in ("description", "rrd_id", "loaded_at", "cost_price"):
        assert unused_column not in plan
    assert_native_equi_joins(report_df)


def test_columns_are_parsed_once_even_when_used_in_filters(spark, large_source):
    plan = get_query_plan(
        select_priced_sales(spark.read.parquet(f"{large_source}/operations.parquet"))
    )
    assert len(re.findall(r"replace\(retail_amount", plan)) == 1


@pytest.mark.parametrize(
    "query", [profitability.top_commission_products, claims.audit_sample_sales]
)
def test_top_n_limit_is_applied_before_the_shuffle(spark, large_source, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, large_source))
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate_on_same_key(
    spark, spark_settings
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    skewed_df = spark.range(90_000, numPartitions=16).withColumn("key", skewed_key)
    counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_size(joined_df) -> int:
        partitions_pdf = joined_df.select(
            "id", "count", F.spark_partition_id().alias("task")
        ).toPandas()
        assert len(partitions_pdf) == 90_000
        return partitions_pdf["task"].value_counts().max()

    assert get_max_partition_size(skewed_df.join(counts_df, "key", "left")) >= 30_000
    assert (
        get_max_partition_size(skew_join(skewed_df, counts_df, ["key"], "left")) < 6_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, spark_settings, how
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_key = F.when(F.col("row_id") % 2 == 0, 0).otherwise(F.col("row_id") % 999)
    lines_df = spark.range(20_000).toDF("row_id").withColumn("key", skewed_key)
    lookup_df = spark.range(1_000).withColumn("key", F.col("id") % 800)
    joined_df = salted_join(lines_df, lookup_df, ["key"], how)

    assert_rows(joined_df, lines_df.join(lookup_df, "key", how))
    assert "Broadcast" not in get_query_plan(joined_df)
    partition_ids = joined_df.select(F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts(normalize=True).max() < 0.3
    assert salted_join(lines_df.limit(0), lookup_df, ["key"], how).isEmpty()


def test_enrichment_with_large_lookups_uses_one_join_and_no_sort(
    spark, spark_settings, messy_source
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    enriched_df = reports.enrich_operations(spark, messy_source)
    assert "Sort" not in get_query_plan(enriched_df)
    assert len(re.findall(r"\(\d+\) \w+Join", get_query_plan(enriched_df))) == 1
    assert_same_table(
        enriched_df, run_sql(messy_source, get_query_sql(reports.enrich_operations))
    )


def test_lookup_too_large_to_hash_falls_back_to_sort_merge_join(
    spark, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 100)
    lines_df = spark.range(100).withColumn("row_id", F.col("id"))
    assert "SortMergeJoin" in get_query_plan(
        salted_join(lines_df, spark.range(1_000), ["id"], "left")
    )


def test_enrichment_with_small_lookups_does_not_shuffle_lines(spark, large_source):
    assert "hashpartitioning" not in get_query_plan(
        reports.enrich_operations(spark, large_source)
    )


@pytest.mark.parametrize(
    "query", [profitability.revenue_abc_classes, claims.overcharged_sales]
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, spark_settings, messy_source, query
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = run_sql(messy_source, get_query_sql(query))
    with losing_shuffle_output(spark):
        assert_same_table(query(spark, messy_source), expected)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir)
    assert make_scratch_path(spark, "x") != make_scratch_path(spark, "x")


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_local_session_without_checkpoint_dir_sets_a_default():
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    ] == checkpoint_dirs
