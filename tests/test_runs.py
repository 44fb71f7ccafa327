"""End-to-end tests of the job entry points: resuming after failure, empty input and the CLI."""

import pytest

from tellerworks.analysis import RISK_VIEWS
from tellerworks.cli import main
from tellerworks.jobs import flags, load, market, publish, risk
from tellerworks.jobs.journals import JOURNALS
from tellerworks.jobs.refresh import run_refresh
from tellerworks.queries.fraud_sql import FULL_REFRESH
from tellerworks.schema import TRANSACTIONS
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables
from tests.awkward import write_input_folder
from tests.feeds import INSTRUMENTS, make_inbox_transaction, make_quote_response
from tests.rows import AS_OF, assert_matches_sql, row_multiset, index_by_key, values


def test_failed_refresh_resumes_without_repeating_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = str(data_dir / "sf0.001")
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(risk, "decide_loans", lambda *_: 1 / 0)
        run_refresh(spark, input_dir, output_dir, AS_OF)
    assert risk.DECISIONS not in Store(spark, output_dir)

    assert_matches_sql(
        run_refresh(spark, input_dir, output_dir, AS_OF), FULL_REFRESH, input_dir
    )
    store = Store(spark, output_dir)
    assert store.tables().run_log.where(f"run_time = '{AS_OF}'").count() == 3
    assert {load.QUARANTINE, risk.DECISIONS, *publish.DASHBOARD} <= set(store.names())
    run_refresh(spark, input_dir, output_dir, AS_OF)
    assert Store(spark, output_dir).version == store.version


def test_empty_ledger_produces_empty_datasets(spark, tmp_path):
    summary_df = publish.run_dashboard(
        spark, write_input_folder(tmp_path, {}), str(tmp_path / "out"), AS_OF
    )
    assert row_multiset(summary_df, "row_count", "control_total") == {(0, 0): 7}


def test_risk_run_is_idempotent_and_queryable(spark, awkward_bank, tmp_path, capsys):
    as_of_args = ["--as-of", AS_OF.isoformat()]
    row_counts = []
    for _ in range(2):
        assert (
            main(
                [
                    "risk",
                    "--input",
                    awkward_bank,
                    "--output",
                    str(tmp_path),
                    *as_of_args,
                ]
            )
            == 0
        )
        store = Store(spark, str(tmp_path))
        row_counts.append({name: store.read(name).count() for name in store.names()})
    assert row_counts[0] == row_counts[1]
    assert all(spark.catalog.tableExists(view) for view in RISK_VIEWS)

    statement = "SELECT count(*) AS scored FROM v_credit_scores JOIN loan_decisions USING (customer_id, credit_score)"
    capsys.readouterr()
    assert main(["sql", "--ledger", str(tmp_path), *as_of_args, statement]) == 0
    assert f"|{row_counts[0]['customers']} " in capsys.readouterr().out


def test_interleaved_jobs_do_not_drop_or_duplicate_rows(spark, tmp_path, capsys):
    input_tables = {
        "customers": [{}],
        "accounts": [{}],
        "ledger_transactions": [{"merchant_country": "FR"}],
        "ledger_inbox": [make_inbox_transaction(1, merchant_country="DE")],
        "instruments": INSTRUMENTS,
        "market_responses": [make_quote_response("ABC", "2")],
        "trades": [{"symbol": "ABC"}],
        "fraud_reviews": [{"transaction_id": 1, "is_confirmed_fraud": True}],
    }
    input_dir = write_input_folder(tmp_path, input_tables)
    store_root = str(tmp_path / "store")

    def ingest_and_verify() -> None:
        market.run_market(spark, input_dir, store_root, AS_OF)
        load.run_load(spark, f"{input_dir}/ledger_inbox.parquet", store_root, AS_OF)
        store = Store(spark, store_root)
        assert row_multiset(store.tables().transactions, "transaction_id") == {
            1: 1,
            2: 1,
            3: 1,
        }
        assert values(market.get_posted_trades(store), "transaction_id", "amount") == [
            (2, 2)
        ]
        assert values(
            load.with_record_ids(store, TRANSACTIONS), "transaction_id", "amount"
        ) == [(3, 5)]

    risk.run_risk(spark, input_dir, store_root, AS_OF)
    flags.record_verdicts(
        Store(spark, store_root), Tables.in_folder(spark, input_dir).fraud_reviews
    )
    ingest_and_verify()
    for command in ("risk", "migrate"):
        assert main([command, "--input", input_dir, "--output", store_root]) == 1
        assert "would lose them" in capsys.readouterr().err

    assert (
        main(
            [
                "sql",
                "--ledger",
                store_root,
                "SELECT 'flags: ' || total_flags FROM v_fraud_summary",
            ]
        )
        == 0
    )
    assert "flags: 1" in capsys.readouterr().out
    assert values(risk.run_rescore(spark, store_root, AS_OF), "fraud_flags") == [3]
    flags_df = Store(spark, store_root).read(flags.FLAGS)
    assert index_by_key(flags_df, "transaction_id", "is_confirmed_fraud") == {
        1: True,
        2: False,
        3: False,
    }
    ingest_and_verify()

    risk.run_risk(spark, input_dir, store_root, AS_OF, rebuild=True)
    assert not set(JOURNALS) & set(Store(spark, store_root).names())
    ingest_and_verify()


def test_rescore_fails_when_store_has_no_ledger(spark, tmp_path, capsys):
    assert main(["rescore", "--store", str(tmp_path)]) == 1
    assert "holds no ledger" in capsys.readouterr().err


def test_daily_maintenance_cli_commands(spark, awkward_bank, tmp_path):
    def run_cli(command: str) -> Store:
        assert (
            main(
                [
                    *command.split(),
                    "--store",
                    str(tmp_path),
                    "--as-of",
                    AS_OF.isoformat(),
                    "--show",
                    "0",
                ]
            )
            == 0
        )
        return Store(spark, str(tmp_path))

    initial_count = (
        run_cli(f"attach --input {awkward_bank}").tables().transactions.count()
    )
    market_store = run_cli(f"market --input {awkward_bank} --stocks-only")
    assert (
        market_store.tables().transactions.count()
        == initial_count + market_store.read(market.POSTED_TRADES).count()
        > initial_count
    )
    assert (
        not run_cli(f"merge-flags --input {awkward_bank}")
        .read(flags.FLAGS)
        .where("is_reviewed")
        .isEmpty()
    )
    assert "fraud_model_scores" in run_cli(
        f"model fraud_model --ledger {tmp_path} --input {awkward_bank}"
    )
    assert row_multiset(run_cli("compact").tables().transactions) == row_multiset(
        market_store.tables().transactions
    )


def test_missing_table_fails_with_clear_error(spark, tmp_path, capsys):
    assert (
        main(["risk", "--input", str(tmp_path), "--output", str(tmp_path / "out")]) == 1
    )
    assert "Table customers is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
