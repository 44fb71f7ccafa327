"""Test fraud rules at their boundary values and against brute force, for both regular and skewed accounts."""

import random
from datetime import datetime, timedelta

from tellerworks.jobs import flags
from tellerworks.operators import timelines
from tellerworks.operators.fraud import (
    AccountDrain,
    DormantWakeup,
    LargeDebit,
    NewCountry,
    RapidBurst,
    find_hits,
)
from tellerworks.plans import joins
from tellerworks.queries.fraud import fraud_threshold_sweep
from tellerworks.queries.fraud_sql import FRAUD_THRESHOLD_SWEEP
from tellerworks.schema import FRAUD_FLAGS, TRANSACTIONS
from tests.awkward import generate_edge_case_transactions
from tests.rows import (
    AS_OF,
    assert_matches_sql,
    row_multiset,
    bank,
    index_by_key,
    get_executed_plan,
    make_dataframe,
    make_records,
    values,
)

START = datetime(2026, 1, 1)


def hits(spark, rule, rows) -> dict:
    return index_by_key(
        find_hits(make_dataframe(spark, TRANSACTIONS, rows), [rule]),
        "transaction_id",
        "description",
    )


def after(account_id: int, *offsets: float, **overrides) -> list[dict]:
    return [
        {
            "account_id": account_id,
            "txn_date": START + timedelta(seconds=offset),
            **overrides,
        }
        for offset in offsets
    ]


def test_large_debit_must_strictly_exceed_three_times_account_mean(spark, either_path):
    amounts = {1: (10, 10, 10, 90), 3: (10, 10, 10, 91)}
    rows = [
        {"account_id": account_id, "amount": amount}
        for account_id in amounts
        for amount in amounts[account_id]
    ]
    assert hits(spark, LargeDebit(), rows) == {
        8: "Debit of $91.00 exceeds 3x account avg ($30.25)"
    }


def test_burst_window_is_centred_on_each_row(spark, either_path):
    rows = after(1, 0, 540, 1080) + after(3, 0, 300, 600) + after(5, 0, 300, 600.000001)
    rows += (
        after(7, 30, status="FAILED")
        + after(7, 0, 60)
        + [{"account_id": 9, "txn_date": None}] * 3
    )
    assert set(hits(spark, RapidBurst(), rows)) == {2, 4, 5, 6, 8, 10}


def test_detects_burst_spanning_unix_epoch(spark, either_path):
    txn_dates = [
        datetime(1970, 1, 1) + timedelta(seconds=offset)
        for offset in (-0.9, -0.8, -0.7, 599.7, 599.8, 599.9)
    ]
    assert (
        len(
            hits(
                spark, RapidBurst(), [{"txn_date": txn_date} for txn_date in txn_dates]
            )
        )
        == 6
    )


def test_dormant_wakeup_flags_all_rows_with_tied_timestamps(spark, either_path):
    sixty_days = 60 * 86400
    rows = (
        after(1, 0, sixty_days)
        + after(3, 0, sixty_days + 1, sixty_days + 1)
        + after(3, 100, status="FAILED")
    )
    rows += after(5, 0, sixty_days + 43200)
    format_message = "Transaction after {} days of inactivity".format
    assert hits(spark, DormantWakeup(), rows) == {
        4: format_message(60),
        5: format_message(60),
        8: format_message(61),
    }


def test_new_country_flags_ties_and_null_dates(spark, either_path):
    rows = after(1, 5, 5, 9, merchant_country="UK") + after(
        1, 0, merchant_country="UK", status="FAILED"
    )
    rows += [
        {"merchant_country": None},
        {"merchant_country": "us"},
        {"merchant_country": "UK", "txn_date": None},
    ]
    assert set(hits(spark, NewCountry(), rows)) == {1, 2, 6, 7}


def test_account_drain_requires_income_and_ratio_above_threshold(spark):
    rows = []
    for month, (income, expenses) in enumerate(
        [(100, 150), (100, "150.01"), (0, 500)], start=1
    ):
        day = f"2026-0{month}-01"
        rows += [
            {"txn_date": day, "amount": income, "txn_type": "CREDIT"},
            {"txn_date": day, "amount": expenses},
        ]
    assert hits(spark, AccountDrain(), rows) == {
        None: "Month 2026-02: Debits ($150.01) exceeded credits ($100.00) by 50.0%"
    }


def test_timeline_rules_with_custom_thresholds_match_brute_force(spark, either_path):
    rows = make_records(
        TRANSACTIONS, generate_edge_case_transactions(random.Random(8), 900)
    )
    large_debit = LargeDebit(2, with_credits=True)
    burst = RapidBurst(timedelta(minutes=5), 7)
    wakeup = DormantWakeup(timedelta(days=4))
    expected = set()
    for row in rows:
        completed = [
            r
            for r in rows
            if r["account_id"] == row["account_id"] and r["status"] == "COMPLETED"
        ]
        gaps = [
            row["txn_date"] - r["txn_date"]
            for r in completed
            if row["txn_date"] and r["txn_date"] and r is not row
        ]
        is_large = row["txn_type"] == "DEBIT" and row["amount"] * len(
            completed
        ) > 2 * sum(r["amount"] for r in completed)
        rule_results = {
            large_debit: row in completed and is_large,
            burst: sum(abs(gap) <= burst.reach for gap in gaps) >= burst.others,
            wakeup: row in completed
            and min((gap for gap in gaps if gap > timedelta()), default=timedelta())
            > wakeup.quiet,
        }
        expected |= {
            (row["transaction_id"], rule.flag_type)
            for rule, is_hit in rule_results.items()
            if is_hit
        }
    actual = values(
        find_hits(
            make_dataframe(spark, TRANSACTIONS, rows), [large_debit, burst, wakeup]
        ),
        "transaction_id",
        "flag_type",
    )
    assert len({flag_type for _, flag_type in expected}) == 3
    assert sorted(actual) == sorted(expected)


def test_skewed_account_with_identical_timestamps_is_limited_before_shuffle(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id AS transaction_id",
        "1L AS account_id",
        "TIMESTAMP_NTZ '2026-01-01' AS txn_date",
        "'COMPLETED' AS status",
    )
    _, skewed_timeline = timelines.History(skewed_df.checkpoint()).timelines
    is_hit = skewed_timeline.has_nearby(2, timedelta(minutes=10))
    hit_count_df = skewed_timeline.rows.where(is_hit).groupBy().count()
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(hit_count_df).splitlines())
        if "WindowGroupLimit" in line
    )
    assert values(hit_count_df) == [90_000]


def test_skew_sampling_does_not_recompute_earlier_timeline_joins(
    spark, as_if_large, monkeypatch
):
    sampled_plans = []
    monkeypatch.setattr(timelines, "busy_keys", lambda *_: {1: 10**9})
    monkeypatch.setattr(
        joins,
        "busy_keys",
        lambda df, *_: sampled_plans.append(get_executed_plan(df)) or {},
    )
    _, skewed_timeline = timelines.History(
        make_dataframe(spark, TRANSACTIONS, after(1, 0, 30, 150))
    ).timelines
    nearby_columns = [
        skewed_timeline.has_nearby(1, timedelta(seconds=seconds)).alias(
            f"within_{seconds}"
        )
        for seconds in (60, 120)
    ]
    assert len(sampled_plans) == 2 and not any("Join" in plan for plan in sampled_plans)
    assert index_by_key(skewed_timeline.rows, "transaction_id", *nearby_columns) == {
        1: (True, True),
        2: (True, True),
        3: (False, True),
    }


def test_rerunning_rule_with_no_hits_deletes_its_flags(spark, store):
    ledger = bank(spark, after(1, 0, 1, 2, merchant_country="FR"), accounts=[{}])
    for _ in range(2):
        assert flags.store_flags(store, ledger, AS_OF).count() == 4
    remaining_df = flags.replace_rule_flags(store, ledger, AS_OF, RapidBurst(others=3))
    assert values(remaining_df, "flag_type") == [NewCountry.flag_type]
    assert (
        len(
            set(
                values(
                    flags.replace_rule_flags(store, ledger, AS_OF, RapidBurst()),
                    "flag_id",
                )
            )
        )
        == 4
    )


def test_merge_preserves_review_verdicts_and_is_idempotent(spark, store):
    initial_rows = after(1, 5000, merchant_country="FR") + after(
        1, 9000, merchant_country="DE"
    )
    assert values(
        flags.merge_flags(store, bank(spark, initial_rows, accounts=[{}]), START),
        "action",
    ) == ["NEW", "NEW"]
    reviews = [
        {"transaction_id": 2, "is_confirmed_fraud": verdict}
        for verdict in (False, True, None)
    ]
    updated_ledger = bank(
        spark,
        initial_rows + after(1, 0, merchant_country="FR"),
        accounts=[{}],
        fraud_reviews=reviews,
    )
    flags.record_verdicts(store, updated_ledger.fraud_reviews)

    merged_df = flags.merge_flags(store, updated_ledger, AS_OF)
    assert index_by_key(merged_df, "transaction_id", "action") == {
        1: "WITHDRAWN",
        2: "KEPT",
        3: "NEW",
    }
    stored_df = store.read(flags.FLAGS)
    assert index_by_key(
        stored_df, "transaction_id", "flagged_at", "is_confirmed_fraud"
    ) == {2: (START, True), 3: (AS_OF, False)}
    assert len(set(values(stored_df, "flag_id"))) == 2
    flags.merge_flags(store, updated_ledger, AS_OF + timedelta(days=1))
    assert row_multiset(store.read(flags.FLAGS)) == row_multiset(stored_df)


def test_stored_flag_violations_are_reported_per_column(spark, store):
    valid_flag = {
        "transaction_id": 1,
        "account_id": 1,
        "customer_id": None,
        "flag_type": "MANUAL",
        "severity": "LOW",
    }
    rows = [
        valid_flag,
        {**valid_flag, "flag_type": None, "severity": "low"},
        {**valid_flag, "transaction_id": 8, "customer_id": 9},
    ]
    with store.commit():
        store.append(flags.FLAGS, make_dataframe(spark, FRAUD_FLAGS, rows))
    assert sorted(
        values(flags.check_flags(store, bank(spark, [{}], accounts=[{}])))
    ) == [
        (2, "flag_type", "NOT_NULL", None),
        (2, "severity", "ALLOWED", "low"),
        (3, "customer_id", "REFERENCE", "9"),
        (3, "transaction_id", "REFERENCE", "8"),
    ]


def test_threshold_sweep_matches_sql_on_both_paths(spark, awkward_bank, either_path):
    assert (
        assert_matches_sql(
            fraud_threshold_sweep(spark, awkward_bank),
            FRAUD_THRESHOLD_SWEEP,
            awkward_bank,
        )
        == 44
    )
