"""Tests for the ML models: holdout accuracy, data leakage, and edge-case or missing training data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tellerworks.analysis import Analysis
from tellerworks.jobs import models
from tellerworks.models.anomalies import spending_anomalies
from tellerworks.models.clusters import customer_clusters
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables
from tests.rows import AS_OF, row_multiset, bank, index_by_key, values


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Tables:
    return Tables.in_folder(spark, str(data_dir / "sf0.01"))


def override_columns(tables: Tables, name: str, **column_exprs: str) -> Tables:
    overrides = {
        column: F.expr(expression) for column, expression in column_exprs.items()
    }
    return Tables(
        lambda table: (
            tables[table].withColumns(overrides)
            if table.name == name
            else tables[table]
        )
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    ("name", "at_least"),
    [
        ("fraud_model", 0.85),
        ("late_payment_model", 0.75),
        ("churn_model", 0.85),
        ("category_model", 0.9),
    ],
)
def test_saved_model_meets_holdout_threshold_and_reproduces_scores(
    spark, store, sample, name, at_least
):
    scored_df = models.train(store, name, sample, AS_OF)
    holdout_pdf = scored_df.where("split = 'TEST'").toArrow().to_pandas()
    labels = holdout_pdf["label"]
    predictions = holdout_pdf[models.TASKS[name].prediction]
    metric = (
        (labels == predictions).mean()
        if name == "category_model"
        else area_under_curve(labels, predictions)
    )
    assert metric >= at_least
    assert row_multiset(
        models.score(Store(spark, store.root), name, sample, AS_OF)
    ) == row_multiset(scored_df)


def test_holdout_labels_do_not_affect_fraud_probabilities(store, sample):
    holdout_review_ids = values(
        sample.transactions.where("(txn_date < '2026-04-01') IS NOT TRUE").join(
            sample.fraud_reviews, "transaction_id"
        ),
        "review_id",
    )
    flipped_tables = override_columns(
        sample,
        "fraud_reviews",
        is_confirmed_fraud=f"is_confirmed_fraud != (review_id IN {tuple(holdout_review_ids)})",
    )
    baseline_df, flipped_df = (
        models.train(store, "fraud_model", tables, AS_OF)
        for tables in (sample, flipped_tables)
    )
    assert row_multiset(
        baseline_df, "transaction_id", "fraud_probability"
    ) == row_multiset(flipped_df, "transaction_id", "fraud_probability")


@pytest.mark.parametrize(
    ("name", "table", "change", "unaffected"),
    [
        (
            "late_payment_model",
            "loan_payments",
            {"status": "if(due_date >= '2025-10-07', 'OVERDUE', status)"},
            "due_date <= '2025-10-07'",
        ),
        (
            "churn_model",
            "ledger_transactions",
            {"status": "if(txn_date >= '2026-01-01', 'FAILED', status)"},
            "split = 'TRAIN'",
        ),
        ("category_model", "ledger_transactions", {"category_id": "1L"}, "true"),
    ],
)
def test_features_have_no_target_leakage(sample, name, table, change, unaffected):
    def collect_features(tables):
        examples_df = models.TASKS[name].examples(tables, AS_OF)
        key = examples_df.columns[0]
        features_json = F.to_json(examples_df.columns[-1])
        if name == "late_payment_model":
            examples_df = examples_df.join(sample.loan_payments, key)
        return row_multiset(examples_df.where(unaffected).select(key, features_json))

    baseline_features = collect_features(sample)
    assert baseline_features and baseline_features == collect_features(
        override_columns(sample, table, **change)
    )


@pytest.mark.parametrize("name", models.TASKS)
def test_edge_case_rows_get_valid_predictions(spark, store, awkward_bank, name):
    predictions = values(
        models.train(store, name, Tables.in_folder(spark, awkward_bank), AS_OF),
        models.TASKS[name].prediction,
    )
    assert all(
        value in (1, 2, 3, 4) if name == "category_model" else 0 <= value <= 1
        for value in predictions
    )


def test_models_return_default_predictions_without_training_data(spark, store):
    tables = bank(spark, [{}])
    assert values(models.train(store, "fraud_model", tables, AS_OF)) == [
        (1, "SCORE", None, 0.5)
    ]
    assert values(models.train(store, "category_model", tables, AS_OF)) == [
        (1, "SCORE", None, None)
    ]


def test_clusters_have_low_inertia_and_correct_centroid_distances(sample):
    segments_df = Analysis(sample, AS_OF).segments
    clusters_pdf = (
        customer_clusters(segments_df)
        .join(segments_df.drop("segment"), "customer_id")
        .toArrow()
        .to_pandas()
    )
    features = (
        clusters_pdf[["total_assets", "avg_monthly_income", "total_txns"]]
        .astype(float)
        .clip(lower=0)
        .apply(np.log1p)
    )
    features["thrift"] = clusters_pdf["savings_rate_pct"].astype(float).clip(-100, 100)
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroid_offsets = scaled_features - scaled_features.groupby(
        clusters_pdf["cluster_id"]
    ).transform("mean")
    assert np.allclose(
        clusters_pdf["distance"], np.linalg.norm(centroid_offsets, axis=1)
    )
    assert set(clusters_pdf["cluster_id"]) == set(range(5))
    assert (clusters_pdf["distance"] ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("count", [0, 3])
def test_identical_customers_share_one_cluster(spark, count):
    tables = bank(
        spark,
        customers=[{}] * count,
        accounts=[{"customer_id": i + 1} for i in range(count)],
    )
    assert (
        values(
            customer_clusters(Analysis(tables, AS_OF).segments),
            "cluster_id",
            "distance",
        )
        == [(0, 0)] * count
    )


def test_outliers_in_each_feature_rank_above_typical_transactions(spark):
    typical_txn = {"amount": 20, "merchant_name": "Grocer", "merchant_city": "Home"}
    rows = [
        {**typical_txn, "txn_date": datetime(2026, 1, 1, 13) + timedelta(days=day)}
        for day in range(60)
    ]
    rows[0]["amount"], rows[1]["merchant_name"], rows[2]["merchant_city"] = (
        59,
        "Casino",
        "Away",
    )
    rows[3]["txn_date"] -= timedelta(hours=10)
    rows[4]["merchant_country"] = "FR"
    distinct_merchant_rows = [
        {**row, "account_id": 2, "merchant_name": f"Shop {i}"}
        for i, row in enumerate(rows[5:])
    ]
    analysis = Analysis(
        bank(
            spark,
            [
                *rows,
                *distinct_merchant_rows,
                {"txn_date": None, "amount": 0, "merchant_country": None},
            ],
            accounts=[{}, {}],
        ),
        AS_OF,
    )

    ranked_df = spending_anomalies(
        analysis.ledger.transactions, analysis.ledger.accounts, analysis.flags
    )
    actual = values(
        ranked_df.orderBy("anomaly_rank"),
        "transaction_id",
        "main_reason",
        "anomaly_rank",
    )
    assert {row[:2] for row in actual[:4]} == {
        (1, "amount"),
        (2, "merchant"),
        (3, "place"),
        (4, "hour"),
    }
    assert 5 not in {row[0] for row in actual}
    assert [row[2] for row in actual] == list(
        range(1, len(rows) + len(distinct_merchant_rows) + 1)
    )


def test_repeated_anomalous_charges_and_large_credit_rank_highest(spark, either_path):
    typical_txn = {"amount": 20, "merchant_name": "Grocer", "merchant_city": "Home"}
    rows = [
        {**typical_txn, "txn_date": datetime(2026, 1, 1, 13) + timedelta(days=day)}
        for day in range(60)
    ]
    for row in rows[57:59]:
        row.update(merchant_name="Casino", merchant_city="Away")
    rows[59].update(amount=900_000, txn_type="CREDIT")
    tables = bank(spark, rows, accounts=[{}])
    ranked_df = spending_anomalies(
        tables.transactions, tables.accounts, tables.fraud_reviews
    ).orderBy("anomaly_rank")
    actual = values(ranked_df, "transaction_id", "anomaly_score")
    assert {transaction_id for transaction_id, _ in actual[:3]} == {
        58,
        59,
        60,
    } and actual[2][1] > 1 > actual[3][1]


def test_category_model_loads_after_store_is_moved(spark, store, tmp_path):
    tables = bank(
        spark,
        [{"category_id": n, "description": "ab"[n - 1]} for n in (1, 2)],
        categories=[{}, {}],
    )
    expected = row_multiset(models.train(store, "category_model", tables, AS_OF))
    moved_store = Store(spark, str((tmp_path / "store").rename(tmp_path / "moved")))
    assert (
        row_multiset(models.score(moved_store, "category_model", tables, AS_OF))
        == expected
    )


@pytest.mark.parametrize("name", ["fraud_model", "category_model"])
def test_last_three_months_are_held_out(spark, name):
    rows = [
        {"txn_date": timestamp, "category_id": 1}
        for timestamp in ("2026-03-31 23:59:59.999999", "2026-04-01")
    ]
    reviews = [
        {"transaction_id": transaction_id, "is_confirmed_fraud": True}
        for transaction_id in (1, 2)
    ]
    tables = bank(
        spark, [*rows, {}], accounts=[{}], categories=[{}], fraud_reviews=reviews
    )
    examples_df = models.TASKS[name].examples(tables, AS_OF)
    assert index_by_key(examples_df, "transaction_id", "split") == {
        1: "TRAIN",
        2: "TEST",
        3: "SCORE",
    }


def test_instalments_due_on_or_after_cutoff_are_held_out(spark):
    payments = [
        {"due_date": "2025-12-31"},
        {"due_date": "2026-01-01"},
        {"status": "PENDING"},
    ]
    examples_df = models.TASKS["late_payment_model"].examples(
        bank(spark, loan_payments=payments), AS_OF
    )
    assert index_by_key(examples_df, "payment_id", "split") == {
        1: "TRAIN",
        2: "TEST",
        3: "SCORE",
    }


def test_churn_examples_use_one_cutoff_per_split(spark):
    timestamps = (
        "2025-12-31 23:59:59",
        "2026-01-01",
        "2026-03-31 23:59:59",
        "2026-04-01",
        "2026-06-30",
    )
    rows = [
        {"account_id": account_id, "txn_date": timestamp}
        for account_id, timestamp in enumerate(timestamps, start=1)
    ]
    tables = bank(
        spark,
        rows,
        customers=[{}] * 5,
        accounts=[{"customer_id": row["account_id"]} for row in rows],
    )
    assert sorted(
        values(
            models.TASKS["churn_model"].examples(tables, AS_OF),
            "customer_id",
            "split",
            "label",
        )
    ) == [(1, "TRAIN", True), (2, "TEST", True), (3, "TEST", True), (4, "SCORE", None)]
