"""Test holdout accuracy on the sample tables and behaviour on small cases with known results."""

import math
import random

import numpy as np
import pytest

from takerate.models.categories import classify_card_category
from takerate.models.forecast import forecast_next_week, forecast_weekly_commission
from takerate.models.payouts import PayoutModel, estimate_payouts
from takerate.models.segments import cluster_commission_profiles
from takerate.models.unusual_days import score_unusual_days
from tests.building import LOGISTICS, RETURN, SALE, day, line
from tests.comparing import query_rows, assert_rows, collect_rows


def test_payout_model_beats_constant_ratio_baseline_on_latest_week(spark, large_source):
    sales_sql = "FROM dated_lines WHERE is_sale AND retail > 0"
    training_sql = f"{sales_sql} AND age >= 7 AND pay IS NOT NULL"
    [(baseline_ratio,)] = query_rows(
        large_source, f"SELECT sum(pay) / sum(retail) {training_sql}"
    )
    scored_df = estimate_payouts(spark, large_source)

    recent_sales = query_rows(
        large_source, f"SELECT row_id, retail, pay {sales_sql} AND age < 7"
    )
    assert_rows(scored_df.drop("expected_pay"), recent_sales)
    pdf = scored_df.toPandas()
    assert np.isfinite(pdf.expected_pay).all()
    baseline_mae = (pdf.pay - pdf.retail * baseline_ratio).abs().mean()
    assert (pdf.pay - pdf.expected_pay).abs().mean() < 0.4 * baseline_mae


def test_payout_model_ignores_recent_pay_and_handles_unseen_values(
    spark, make_source, target
):
    def make_sale(on, spp, pay, category="Mugs"):
        return line(on=on, spp=spp, pay=pay, subject_name=category)

    training = [
        make_sale(on, str(spp), str(75 + spp)) for on in (1, 2, 3) for spp in (0, 10)
    ]
    recent = [
        make_sale(20, "4", "1"),
        make_sale(20, "", "n/a"),
        make_sale(20, "4", "-9e9", "never seen"),
    ]
    scored_df = estimate_payouts(
        spark, make_source(operations=training + recent), target
    )

    assert_rows(
        scored_df.select("row_id", "expected_pay"), [(7, 79.0), (8, 80.0), (9, 79.0)]
    )
    assert PayoutModel.load(spark, target).overall.first().slope == pytest.approx(-1)


def test_payout_is_null_without_training_data(spark, make_source):
    assert_rows(
        estimate_payouts(spark, make_source(operations=[line()])),
        [(1, 100.0, 80.0, None)],
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, large_source):
    daily_totals = query_rows(
        large_source,
        """SELECT subject_name, rr_dt, age, coalesce(sum(contribution), 0)
        FROM dated_lines GROUP BY ALL""",
    )
    amounts = {
        (name, rr_dt.toordinal()): amount for name, rr_dt, _, amount in daily_totals
    }
    rows = collect_rows(forecast_weekly_commission(spark, large_source))

    assert len(rows) == 7 * len(
        {name for name, _, age, _ in daily_totals if 7 <= age < 35}
    )
    error = naive_error = 0.0
    for name, rr_dt, actual, forecast in rows:
        assert actual == pytest.approx(amounts.get((name, rr_dt.toordinal()), 0.0))
        error += abs(actual - forecast)
        naive_error += abs(actual - amounts.get((name, rr_dt.toordinal() - 7), 0.0))
    assert error <= naive_error


def test_forecast_learns_weekly_seasonality_from_earlier_weeks_only(spark, make_source):
    seasonal_lines = [line(on=n, pay=str(100 - n % 7)) for n in range(1, 29)]
    expected = [(day(n), float(n % 7)) for n in range(29, 36)]
    forecast_df = forecast_next_week(spark, make_source(operations=seasonal_lines))
    assert_rows(forecast_df.select("rr_dt", "forecast"), expected)

    holdout_lines = [line(on=35, retail="9999"), line(on=35, subject_name="new")]
    backtest_df = forecast_weekly_commission(
        spark, make_source(operations=seasonal_lines + holdout_lines)
    )
    assert_rows(backtest_df.select("rr_dt", "forecast"), expected)


def test_segments_explain_at_least_half_the_variance(spark, large_source):
    segments_df = cluster_commission_profiles(spark, large_source)
    profiles_sql = """SELECT barcode, avg(rate), avg(spp), avg(is_return::INTEGER) FROM kept_lines
        WHERE is_trade AND barcode <> '' AND retail > 0 AND pay + spp IS NOT NULL
        GROUP BY barcode HAVING count(*) >= 5"""
    assert_rows(segments_df.drop("segment"), query_rows(large_source, profiles_sql))

    pdf = segments_df.toPandas()
    features = pdf[["rk_avg", "spp_avg", "return_share"]]
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.5 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("pays", [[], ["80"], ["80", "80", "10", "10"]])
def test_identical_profiles_share_a_segment(spark, make_source, pays):
    lines = [line(f"B{n}", pay=pay) for n, pay in enumerate(pays)] * 5
    rows = cluster_commission_profiles(spark, make_source(operations=lines)).collect()

    assert len(rows) == len(pays)
    assert len({(row.rk_avg, row.segment) for row in rows}) == len(set(pays))
    assert len({row.segment for row in rows}) == len(set(pays))


def test_categories_are_predicted_for_holdout_cards(spark, large_source):
    cards = classify_card_category(spark, large_source).toPandas()
    holdout = cards[cards.card_set == "test"]

    assert len(holdout) >= 300
    assert (holdout.predicted_category == holdout.known_category).mean() >= 0.7
    assert set(cards.predicted_category) <= set(
        cards[cards.card_set == "train"].known_category
    )


def test_cards_are_labelled_and_split_by_their_first_row(spark, messy_source):
    expected_sql = """SELECT nmid,
            if(known IS NULL, 'unlabelled', if(row_id % 5 = 0, 'test', 'train')),
            known
        FROM first_card LEFT JOIN (
            SELECT nm_id, subject_name AS known FROM text_lines WHERE known <> ''
            GROUP BY nm_id, known
            QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY count(*) DESC, known) = 1
        ) ON nm_id = nmid
        WHERE nmid <> '' AND description <> ''"""
    cards_df = classify_card_category(spark, messy_source).where(
        "predicted_category IS NOT NULL"
    )
    assert_rows(
        cards_df.drop("predicted_category"), query_rows(messy_source, expected_sql)
    )


def test_prediction_uses_full_text_and_is_case_insensitive(spark, make_source):
    texts = [
        "большая кружка для чая",
        "кружка для кофе",
        "кружка чая",
        "лампа для стола",
        "кружка",
    ]
    texts += ["яркая лампа стола", "для " * 9000 + "ЛАМПА!", "???"]
    labels = ["Mugs", "Mugs", "Mugs", "Lamps", "held out", "Lamps"]
    source = make_source(
        cards=[(str(n), "", "", text) for n, text in enumerate(texts)],
        operations=[
            line(nm_id=str(n), subject_name=label) for n, label in enumerate(labels)
        ],
    )
    predictions_df = classify_card_category(spark, source).where("card_set <> 'train'")
    expected = [("4", "Mugs"), ("6", "Lamps"), ("7", "Mugs")]
    assert_rows(predictions_df.select("nmid", "predicted_category"), expected)


def test_no_category_is_predicted_without_training_cards(spark, make_source):
    cards_df = classify_card_category(spark, make_source(cards=[("1", "", "", "text")]))
    assert_rows(cards_df, [("1", "unlabelled", None, None)])


def test_flags_exactly_the_injected_anomalies(spark, make_source):
    rng = random.Random(4)

    def generate_daily_lines(
        on, tariff=25, discount=10, kinds=(SALE,) * 12 + (RETURN,) + (LOGISTICS,) * 7
    ):
        for _ in range(60):
            spp = rng.gauss(discount, 3)
            pay = 100 - rng.gauss(tariff, 1) + spp
            yield line("B1", rng.choice(kinds), on, "100", f"{pay:.2f}", f"{spp:.2f}")

    anomalies = {
        5: ("total", {"tariff": 29}),
        15: ("discount", {"discount": 18}),
        25: ("return_share", {"kinds": (SALE, RETURN, LOGISTICS)}),
        35: ("logistics_share", {"kinds": (LOGISTICS,)}),
    }
    lines = [
        row
        for on in range(45)
        for row in generate_daily_lines(on, **anomalies.get(on, ("", {}))[1])
    ]
    new_product_lines = [line("B2", on=1), line("B2", on=2), line("B2", on=3, pay="0")]
    source = make_source(
        operations=lines + new_product_lines, barcode_map=[("B1", "Q1"), ("B2", "Q2")]
    )

    flagged_df = score_unusual_days(spark, source).where("is_unusual")
    expected = [("Q1", day(on), signal) for on, (signal, _) in anomalies.items()]
    assert_rows(flagged_df.select("qr", "rr_dt", "main_signal"), expected)


def test_every_active_product_day_gets_a_finite_score(spark, messy_source):
    scores_df = score_unusual_days(spark, messy_source)
    rows = collect_rows(scores_df.select("qr", "rr_dt", "n_lines", "score"))
    expected_sql = "SELECT qr, rr_dt, count(*) FROM dated_lines JOIN map_rows USING (barcode) GROUP BY ALL"

    assert_rows([row[:3] for row in rows], query_rows(messy_source, expected_sql))
    assert all(math.isfinite(score) and score >= 0 for *_, score in rows)
