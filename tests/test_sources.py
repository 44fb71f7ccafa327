"""Tests for the store, schema validation and text exports."""

import gzip
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tellerworks.errors import (
    ConcurrentWriteError,
    LedgerError,
    MissingTableError,
    SchemaError,
)
from tellerworks.jobs.exports import export_ledger
from tellerworks.jobs.ledger import upsert
from tellerworks.plans.frames import literal_rows
from tellerworks.schema import ACCOUNTS, LEDGER_TABLES
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables, validate_table_schema, read_table
from tellerworks.sources.text_exports import FORMATS
from tests.awkward import edge_case_timestamps
from tests.rows import row_multiset, bank, make_dataframe, values


def test_failed_commit_rolls_back(spark, store):
    with store.commit():
        initial_df = store.append("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit():
        store.replace("numbers", spark.range(9))
        with store.commit():
            store.append("others", spark.range(1))
            store.set_mark("done", True)
        raise KeyboardInterrupt
    for reader in (store, Store(spark, store.root)):
        assert (
            reader.names(),
            reader.mark("done"),
            row_multiset(reader.read("numbers")),
        ) == (["numbers"], None, row_multiset(initial_df))


def test_reads_have_snapshot_isolation(spark, store):
    with store.commit():
        snapshot_df = store.replace("numbers", spark.range(2))
    with store.commit():
        store.replace("numbers", spark.range(5, 6))
    assert (sorted(values(snapshot_df)), values(store.read("numbers"))) == ([0, 1], [5])


def test_copied_store_reads_own_files_without_older_commits(spark, store, tmp_path):
    for row_count in (1, 2):
        with store.commit():
            store.append("numbers", spark.range(row_count))
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*00000001.json*"),
    )
    copied_store = Store(spark, str(tmp_path / "copy"))
    assert all(
        folder.startswith(copied_store.root)
        for folder in copied_store.folders("numbers")
    )
    assert (copied_store.version, copied_store.read("numbers").count()) == (2, 3)


def test_stale_writer_raises_concurrent_write_error(spark, store):
    other_writer = Store(spark, store.root)
    with other_writer.commit():
        other_writer.set_mark("winner", "rival")
    with pytest.raises(ConcurrentWriteError), store.commit():
        store.set_mark("winner", "store")
    assert Store(spark, store.root).mark("winner") == "rival"


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def upsert_rows(*rows):
        upsert(
            store,
            "totals",
            literal_rows(spark, rows, "id int, month string, total int"),
            ["id", "month"],
            "month",
        )

    upsert_rows((1, "2026-01", 10), (1, None, 20), (2, None, 30), (1, "a b/c", 40))
    unaffected_folders = [
        folder for folder in store.folders("totals") if folder.endswith("2026-01")
    ]
    upsert_rows((1, None, 21), (2, "a b/c", 50))
    assert set(row_multiset(store.read("totals"))) == {
        (1, "2026-01", 10),
        (1, None, 21),
        (2, None, 30),
        (1, "a b/c", 40),
        (2, "a b/c", 50),
    }
    assert len(unaffected_folders) == 1 and unaffected_folders[0] in store.folders(
        "totals"
    )


def test_added_column_is_null_in_older_files(spark, store):
    extended_df = spark.range(1, 2).withColumn("note", F.lit(""))
    with store.commit():
        store.append("rows", spark.range(1))
        with pytest.raises(SchemaError, match="note"):
            store.append("rows", extended_df)
        for _ in range(2):
            store.add_column("rows", "note", "string")
        store.append("rows", extended_df)
    assert set(row_multiset(Store(spark, store.root).read("rows"))) == {
        (0, None),
        (1, ""),
    }


def test_input_table_schemas_are_validated(spark, tmp_path):
    def write_parquet(name, df):
        df.write.parquet(path := str(tmp_path / name))
        return path

    accounts = make_dataframe(spark, ACCOUNTS, [{}])
    with pytest.raises(MissingTableError, match="accounts"):
        validate_table_schema(spark, str(tmp_path / "nothing"), ACCOUNTS)
    with pytest.raises(SchemaError, match="account_type, balance"):
        validate_table_schema(
            spark,
            write_parquet("short", accounts.drop("account_type", "balance")),
            ACCOUNTS,
        )
    with pytest.raises(SchemaError, match="balance is double"):
        validate_table_schema(
            spark,
            write_parquet("loose", accounts.withColumn("balance", F.lit(0.5))),
            ACCOUNTS,
        )
    validate_table_schema(
        spark, path := write_parquet("lean", accounts.drop("currency")), ACCOUNTS
    )
    assert values(read_table(spark, path, ACCOUNTS), "currency") == [None]


def test_tables_can_be_built_from_dataframes(spark):
    accounts = make_dataframe(spark, ACCOUNTS, [{}])
    tables = Tables.of({"accounts": accounts})
    assert tables.accounts is accounts
    with pytest.raises(MissingTableError, match="customers"):
        tables.customers.count()


@pytest.mark.parametrize("file_format", FORMATS)
def test_text_export_round_trips_all_values(spark, tmp_path: Path, file_format):
    rng = random.Random(6)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "\u2028",
        "é",
        "😀",
        "x",
    ]
    texts = [None, "", "NULL", "null", "\\N", "x" * 70_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(1500)]
    timestamps = [*edge_case_timestamps(), "1582-10-10"]
    ledger = bank(
        spark,
        customers=[{"date_of_birth": "1582-10-10", "is_active": None}],
        transactions=[
            {
                "description": text,
                "market_notes": rng.choice(texts),
                "txn_date": rng.choice(timestamps),
                "amount": "-0.01",
            }
            for text in texts
        ],
    )
    exported = export_ledger(spark, ledger, str(tmp_path / "export"), file_format)
    for table in LEDGER_TABLES:
        assert (
            list(row_multiset(ledger[table]) - row_multiset(exported[table]))[:3] == []
        )
    with pytest.raises(LedgerError, match="already holds"):
        export_ledger(spark, ledger, str(tmp_path / "export"), file_format)


@pytest.mark.parametrize("file_format", FORMATS)
def test_text_export_is_compressed(spark, tmp_path: Path, file_format):
    ledger = bank(
        spark, transactions=[{"description": f"card payment {i}"} for i in range(2000)]
    )
    export_ledger(spark, ledger, str(tmp_path), file_format)
    file_contents = [
        path.read_bytes() for path in tmp_path.glob("ledger_transactions.*/part-*")
    ]
    assert (
        0
        < 3 * sum(map(len, file_contents))
        < sum(len(gzip.decompress(content)) for content in file_contents)
    )
