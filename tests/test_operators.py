"""Compare the distributed operators with brute-force reference implementations."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from takerate.operators.components import connected_components
from takerate.operators.keyed import most_frequent, first_per_key, last_per_key
from takerate.operators.medians import compute_exact_medians
from takerate.operators.ordered import (
    with_rolling_aggregates,
    with_row_number,
    with_running_share,
)
from takerate.operators.period import ReportPeriod
from takerate.plans.families import product_families
from tests.building import day, make_df, line
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def many_tasks(spark_settings):
    """Disable AQE partition coalescing so that groups span partitions even on small data."""
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def events() -> list[tuple[str, int, float]]:
    """Return rows in random order, skewed towards one hot key."""
    rng = random.Random(3)
    times = rng.sample(range(-(10**12), 10**12), 400)
    return [(rng.choice(["hot"] * 12 + ["", "a", "z"]), t, rng.random()) for t in times]


def group_events_by_key(events) -> list[list[tuple]]:
    return [
        list(rows)
        for _, rows in itertools.groupby(sorted(events), key=lambda row: row[0])
    ]


def test_report_period():
    period = ReportPeriod(day(31))
    assert (period.first, period.days[-1], len(period.days)) == (day(2), day(31), 30)
    assert period.earlier(30) == ReportPeriod(day(1)) and period.extended(
        6
    ).first == day(-4)
    assert ReportPeriod(None).earlier(7).extended(7).days == []
    with pytest.raises(ValueError, match="at least one day"):
        ReportPeriod(day(1), 0)


def test_first_and_last_per_key_return_entire_rows(spark):
    df = make_df(
        spark,
        "key string, row_id int, note string",
        [("a", 2, "late"), ("a", 1, None), (None, 3, "x"), (None, 4, "")],
    )
    assert_rows(first_per_key(df, "key"), [("a", 1, None), (None, 3, "x")])
    assert_rows(last_per_key(df, "key"), [("a", 2, "late"), (None, 4, "")])


def test_most_frequent_skips_nulls_and_breaks_ties_by_code_point(spark):
    counts_df = make_df(
        spark, "v string, n int", [(None, 9), ("\U0001f600", 2), ("～", 2), ("a", 1)]
    )
    assert counts_df.agg(most_frequent("v", "n")).first()[0] == "～"


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks, events):
    df = make_df(spark, "g string, t long, v double", events)
    expected = [
        (*row, n)
        for group in group_events_by_key(events)
        for n, row in enumerate(group, 1)
    ]
    assert_rows(with_row_number(df, ["g"], ["t"], "n"), expected)


@pytest.mark.parametrize(("reach", "chunk_rows"), [(1, 7), (20, 50), (20, 3)])
def test_rolling_window_spans_chunk_boundaries(
    spark, many_tasks, events, reach, chunk_rows
):
    df = make_df(spark, "g string, t long, v double", events)
    rolling_df = with_rolling_aggregates(
        df, ["g"], ["t"], reach, {"mean": F.avg("v")}, chunk_rows
    )
    expected = [
        (
            *row,
            (
                statistics.fmean(v for *_, v in group[max(0, n - reach) : n])
                if n
                else None
            ),
        )
        for group in group_events_by_key(events)
        for n, row in enumerate(group)
    ]
    assert_rows(rolling_df, expected)


def test_running_share_with_many_ties(spark, many_tasks):
    amounts = [(f"k{n:03}", float(max(n % 7, 4))) for n in range(200)]
    ranked = sorted(amounts, key=lambda row: (-row[1], row[0]))
    prefix_sums = [0.0, *itertools.accumulate(amount for _, amount in ranked)]
    df = make_df(spark, "k string, v double", amounts)
    shares_df = with_running_share(df, [F.desc("v"), "k"], "v")
    assert_rows(
        shares_df,
        [
            (*row, n + 1, prefix_sums[n] / prefix_sums[-1])
            for n, row in enumerate(ranked)
        ],
    )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_at_any_sketch_accuracy(spark, many_tasks, accuracy):
    rng = random.Random(accuracy)
    groups = {
        f"spread {n}": [rng.lognormvariate(0, 5) for _ in range(n)]
        for n in range(1, 60)
    }
    groups |= {
        f"ties {n}": [float(rng.randrange(3)) for _ in range(n)] for n in range(1, 60)
    }
    groups["hot"] = [rng.gauss(25, 1e-3) for _ in range(30_000)]
    groups["two camps"] = [-1e9] * 500 + [7.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]

    df = make_df(
        spark, "key string, v double", [*rows, ("no values", None)]
    ).repartition(7)
    medians_df = compute_exact_medians(df, ["key"], "v", accuracy=accuracy)
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert sorted(collect_rows(medians_df)) == sorted(expected)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    node_ids = [f"n{n}" for n in random.Random(5).sample(range(10**6), 20_603)]
    chain = node_ids[:20_000]
    star = node_ids[20_000:20_600]
    cycle = node_ids[20_600:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star[1:] * 2)]
    edges += [*itertools.pairwise([*cycle, cycle[0]]), ("loop", "loop"), ("half", None)]

    labelled_df = connected_components(make_df(spark, "a string, b string", edges))
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in collect_rows(components_df)) == sorted(
        map(sorted, [chain, star, cycle])
    )


def test_families_link_by_product_and_listing_and_ignore_blank_keys(spark, make_source):
    listings = [
        ("b", "N1"),
        ("c", "N1"),
        ("e", "Q1"),
        ("f", ""),
        ("g", None),
        ("", "N1"),
        ("", "Q1"),
    ]
    source = make_source(
        operations=[line(barcode, nm_id=nm_id) for barcode, nm_id in listings],
        barcode_map=[
            ("a", "Q1"),
            ("b", "Q1"),
            ("c", "Q2"),
            ("d", "Q2"),
            ("d", "Q2"),
            ("f", ""),
        ],
    )
    linked_rows = [(barcode, "a", 4, 2) for barcode in "abcd"]
    assert_rows(
        product_families(spark, source), linked_rows + [(b, b, 1, 0) for b in "efg"]
    )


def test_unlinked_barcode_forms_its_own_family(spark, make_source):
    assert_rows(
        product_families(spark, make_source(barcode_map=[("a", "Q1")])),
        [("a", "a", 1, 1)],
    )
