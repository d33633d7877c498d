"""Model tests: accuracy on held-out data, target leakage, and edge-case input."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from coverbook.functions.plain_sql import parse_date
from coverbook.models import lapses, queries
from coverbook.plans.plain_sql import (
    LATEST_POLICIES,
    LEDGER,
    PAYMENTS,
    POLICY_DIMENSION,
)
from coverbook.reports.plain_sql import HOLDINGS, MONTHLY_TOTALS
from coverbook.sources.feeds import SCHEMAS
from tests.building import make_feed_rows
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.messy import write_tables

PAST_HOLDINGS_SQL = (
    f"SELECT * FROM ({HOLDINGS}) WHERE policy_start_dt < DATE '2014-01-01'"
)

# Model -> (validity predicate for its predictions, reference SQL for the exact-match columns).
MODELS = {
    queries.late_payment_model: (
        "late_probability BETWEEN 0 AND 1",
        f"SELECT row_id, paid > due AS was_late FROM ({PAYMENTS}) WHERE year(due) >= 2014",
    ),
    queries.policy_lapse_model: (
        "lapse_probability BETWEEN 0 AND 1",
        f"""SELECT policy_id, EXISTS (
                SELECT 1 FROM policy_feed f WHERE f.policy_id = p.policy_id
                    AND f.policy_status = 'Lapsed' AND f.batch_date <= p.policy_start_dt + 365
            ) AS lapsed
            FROM ({POLICY_DIMENSION}) p
            WHERE policy_id IS NOT NULL AND year(policy_start_dt) = 2013""",
    ),
    queries.premium_estimate_model: (
        "estimated_premium > 0 AND estimated_premium < double('inf')",
        f"""SELECT policy_id, max(total_policy_amt) AS insured, p.premium_amt
            FROM ({LATEST_POLICIES}) p JOIN txn_feed USING (policy_id)
            WHERE year(p.policy_start_dt) >= 2014 GROUP BY 1, 3 HAVING insured > 0""",
    ),
    queries.customer_behaviour_clusters: (
        "cluster_no BETWEEN 0 AND 4",
        f"""SELECT customer_id, count(*) AS payments, avg((days_late > 0)::INT) AS late_share,
                avg(days_late) AS mean_days_late,
                avg(coalesce(abs(transaction_amt), 0)) AS mean_amount
            FROM ({PAYMENTS}) WHERE customer_id IS NOT NULL GROUP BY 1""",
    ),
    queries.next_policy_type_model: (
        "recommended_type IS NOT NULL",
        f"""WITH past AS ({PAST_HOLDINGS_SQL})
            SELECT customer_id, count(DISTINCT type_code)::INT AS types_held FROM past GROUP BY 1
            HAVING types_held < (SELECT count(DISTINCT type_code) FROM past)""",
    ),
    queries.collections_forecast: (
        "abs(forecast) < double('inf')",
        f"""WITH totals AS ({MONTHLY_TOTALS})
            SELECT region_code, month_start, coalesce(amount, 0)::DECIMAL(28,2) AS actual
            FROM (
                SELECT DISTINCT region_code, make_date(2014, unnest(range(1, 13)), 1) AS month_start
                FROM totals JOIN region_list USING (region_code)
                WHERE year(totals.month_start) < 2014)
            LEFT JOIN totals USING (region_code, month_start)""",
    ),
    queries.payment_anomalies: (
        "anomaly_score >= 0 AND isnull(main_reason) = (anomaly_score = 0)",
        f"SELECT row_id, txn_id, coalesce(paid, due) AS txn_date FROM ({LEDGER})",
    ),
}


@pytest.mark.parametrize("kind", ["messy", "empty"])
@pytest.mark.parametrize("model", MODELS)
def test_every_eligible_row_gets_valid_prediction(side_by_side, inputs, model, kind):
    def check(model, kind):
        feeds, (is_valid, expected_sql) = inputs[kind], MODELS[model]
        result = model(feeds.spark, feeds.folder)
        with connect(feeds.folder) as connection:
            exact_columns = connection.sql(expected_sql).columns
        assert_matches_sql(result.select(*exact_columns), expected_sql, feeds.folder)
        assert result.where(f"({is_valid}) IS NOT TRUE").isEmpty()

    side_by_side(check)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def late_payments_are_ranked_well(spark, folder):
    scored = queries.late_payment_model(spark, folder).toPandas()
    assert compute_roc_auc(scored.was_late, scored.late_probability) >= 0.70


def lapses_are_ranked_well(spark, folder):
    scored = queries.policy_lapse_model(spark, folder).toPandas()
    assert compute_roc_auc(scored.lapsed, scored.lapse_probability) >= 0.66


def premiums_are_estimated_closely(spark, folder):
    scored = (
        queries.premium_estimate_model(spark, folder)
        .where("premium_amt > 0")
        .toPandas()
    )
    assert (
        scored.estimated_premium / scored.premium_amt.astype(float) - 1
    ).abs().median() <= 0.2


def segments_are_compact(spark, folder):
    scored = queries.customer_behaviour_clusters(spark, folder).toPandas()
    features = np.log1p(scored[["payments", "mean_days_late", "mean_amount"]]).join(
        scored.late_share
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(scored.cluster_no).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == scored.cluster_no).mean() >= 0.97
    assert (
        distances[scored.index, scored.cluster_no].sum()
        <= 0.45 * (scaled**2).sum().sum()
    )


def recommendations_beat_the_most_popular_type(spark, folder):
    with connect(
        folder, advice=queries.next_policy_type_model(spark, folder)
    ) as connection:
        already_held, hits, baseline_hits = connection.execute(f"""
            WITH past AS (SELECT DISTINCT customer_id, type_code FROM ({PAST_HOLDINGS_SQL})),
            bought AS (SELECT customer_id, type_code FROM ({HOLDINGS}) EXCEPT FROM past),
            advised AS (SELECT customer_id, recommended_type AS type_code FROM advice),
            popular AS (
                SELECT customer_id, first(type_code ORDER BY holders DESC, type_code) AS type_code
                FROM advice CROSS JOIN (SELECT type_code, count(*) AS holders FROM past GROUP BY 1)
                ANTI JOIN past USING (customer_id, type_code) GROUP BY 1)
            SELECT (SELECT count(*) FROM advised NATURAL JOIN past),
                (SELECT count(*) FROM advised NATURAL JOIN bought),
                (SELECT count(*) FROM popular NATURAL JOIN bought)""").fetchone()
    assert already_held == 0
    assert hits > 1.1 * baseline_hits


def the_forecast_beats_repeating_last_year(spark, folder):
    with connect(
        folder, result=queries.collections_forecast(spark, folder)
    ) as connection:
        error, naive_error = connection.execute(f"""
            SELECT sum(abs(forecast - actual)), sum(abs(coalesce(amount, 0) - actual))::DOUBLE
            FROM result r LEFT JOIN ({MONTHLY_TOTALS}) t ON t.region_code = r.region_code
                AND t.month_start = r.month_start - INTERVAL 1 YEAR""").fetchone()
    assert error < 0.8 * naive_error


@pytest.mark.parametrize(
    "claim",
    [
        late_payments_are_ranked_well,
        lapses_are_ranked_well,
        premiums_are_estimated_closely,
        segments_are_compact,
        recommendations_beat_the_most_popular_type,
        the_forecast_beats_repeating_last_year,
    ],
)
def test_model_quality_on_held_out_data(side_by_side, spark, sample_data, claim):
    side_by_side(lambda claim: claim(spark, str(sample_data / "sf0.1")))


# Model -> (key and prediction columns, SQL that alters the labels of the scored rows).
LEAKAGE_CASES = {
    queries.late_payment_model: (
        ("row_id", "late_probability"),
        f"""UPDATE txn_feed SET actual_premium_paid_dt = '2013-06-01'
            WHERE row_id IN (SELECT row_id FROM ({PAYMENTS}) WHERE year(due) >= 2014)""",
    ),
    queries.policy_lapse_model: (
        ("policy_id", "lapse_probability"),
        f"""UPDATE policy_feed SET policy_status = 'Lapsed' WHERE policy_id IN (
                SELECT policy_id FROM ({POLICY_DIMENSION}) WHERE year(policy_start_dt) = 2013)""",
    ),
    queries.premium_estimate_model: (
        ("policy_id", "estimated_premium"),
        f"""UPDATE policy_feed SET premium_amt = 1 WHERE policy_id IN (
                SELECT policy_id FROM ({LATEST_POLICIES}) WHERE year(policy_start_dt) >= 2014)""",
    ),
    queries.next_policy_type_model: (
        ("customer_id", "recommended_type"),
        f"""UPDATE policy_feed SET policy_type = 'Kite' WHERE policy_id IN (
                SELECT policy_id FROM ({LATEST_POLICIES}) WHERE year(policy_start_dt) >= 2014)""",
    ),
    queries.collections_forecast: (
        ("region_code", "month_start", "forecast"),
        f"""UPDATE txn_feed SET transaction_amt = 1
            WHERE year({parse_date("actual_premium_paid_dt")}) >= 2014""",
    ),
}


@pytest.mark.parametrize("model", LEAKAGE_CASES)
def test_predictions_have_no_target_leakage(
    side_by_side, inputs, tmp_path_factory, model
):
    def check(model):
        feeds, (columns, update_sql) = inputs["sample"], LEAKAGE_CASES[model]
        modified_dir = tmp_path_factory.mktemp(model.__name__)
        with connect(feeds.folder) as connection:
            connection.execute(update_sql)
            for name in SCHEMAS:
                connection.table(name).write_parquet(
                    str(modified_dir / f"{name}.parquet")
                )
        baseline = collect_sorted_rows(model(feeds.spark, feeds.folder), *columns)
        assert (
            collect_sorted_rows(model(feeds.spark, str(modified_dir)), *columns)
            == baseline
            != []
        )

    side_by_side(check)


def test_saved_model_scores_without_retraining(inputs, warehouse, monkeypatch):
    feeds = inputs["sample"]
    settings = {"location": warehouse.location, "retrain": False}
    first_run = collect_sorted_rows(
        queries.policy_lapse_model(feeds.spark, feeds.folder, **settings)
    )
    monkeypatch.setattr(
        lapses, "train", lambda *_: pytest.fail("The model was trained again.")
    )
    assert (
        collect_sorted_rows(
            queries.policy_lapse_model(feeds.spark, feeds.folder, **settings)
        )
        == first_run
    )


def payment(number, payer=1, delay=0, amount=50, is_reversal=False, policy="P"):
    due = date(2012, 1, 1) + timedelta(number)
    paid = due + timedelta(delay)
    return (
        number,
        f"{due}",
        policy,
        payer,
        f"{due}",
        f"{paid}",
        Decimal(amount),
        is_reversal,
    )


def detect_injected_anomalies(spark, tmp_path, *injected):
    """Return the anomalies in 100 payments; non-injected ones are on time and equal the premium."""
    columns = (
        "policy_id customer_id next_premium_dt actual_premium_paid_dt transaction_amt"
    )
    policies = [(1, "2012-01-01", "P", 1, 50), (2, "2012-01-01", "Q", 2, 50)]
    folder = write_tables(
        tmp_path,
        txn_feed=make_feed_rows(
            f"{columns} is_reversal",
            *map(payment, range(100 - len(injected))),
            *injected,
        ),
        policy_feed=make_feed_rows("policy_id customer_id premium_amt", *policies),
        customer_feed=make_feed_rows(
            "customer_id", (1, "2012-01-01", 1), (2, "2012-01-01", 2)
        ),
    )
    flagged = queries.payment_anomalies(spark, folder).where("anomaly_score > 0")
    return collect_sorted_rows(flagged, "row_id", "main_reason", "anomaly_score")


def test_injected_anomalies_score_highest(spark, tmp_path):
    injected = {
        "amount": payment(100, amount=5_000),
        "timing": payment(101, delay=90),
        "reversal": payment(102, amount=-50, is_reversal=True),
        "party": payment(103, payer=2),
        "sign": payment(104, amount=-50),
    }
    assert detect_injected_anomalies(spark, tmp_path, *injected.values()) == [
        (row[0], reason, pytest.approx(math.log(100)))
        for reason, row in injected.items()
    ]


def test_larger_amounts_score_higher_and_late_payment_without_history_is_flagged(
    spark, tmp_path
):
    injected = [
        payment(100, amount=3_000),
        payment(101, amount=50_000_000),
        payment(102, payer=2, policy="Q", delay=900),
        payment(103, delay=3),
    ]
    assert detect_injected_anomalies(spark, tmp_path, *injected) == [
        (100, "amount", pytest.approx(math.log(50))),
        (101, "amount", pytest.approx(math.log(100))),
        (102, "timing", pytest.approx(math.log(100))),
    ]


def test_oldest_payments_affect_forecast(spark, tmp_path):
    def run_forecast(amount_2010):
        amounts = {2010: amount_2010, 2012: 100, 2013: 100}
        rows = [
            (year, f"{year}-03-01", f"{year}-03-01", "East", Decimal(paid))
            for year, paid in amounts.items()
        ]
        folder = write_tables(
            tmp_path / str(amount_2010),
            txn_feed=make_feed_rows(
                "actual_premium_paid_dt region_name transaction_amt", *rows
            ),
            region_list=[{"region_code": "EAST"}],
        )
        return collect_sorted_rows(
            queries.collections_forecast(spark, folder), "month_start", "forecast"
        )

    assert run_forecast(100) != run_forecast(900)
