"""A small banking dataset dense with edge cases. All names, payloads and corruptions are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tellerworks import schema
from tests.rows import make_records

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STOCKS = ("AAA", "BBB", "CCC", "UNPRICED")
_COINS = ("XXX", "YYY", "ZZZ")


def write_input_folder(folder: Path, tables: dict) -> str:
    """Write partial rows, keyed by table name, to an input folder. Omitted tables are written empty."""
    for table in schema.INPUT_TABLES:
        types = [
            _ARROW_TYPES.get(f.type) or pa.decimal128(*json.loads(f"[{f.type[8:-1]}]"))
            for f in table.fields
        ]
        arrow_schema = pa.schema(zip(table.columns, types, strict=True))
        rows = make_records(table, tables.get(table.name, ()))
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def _random_rows(rng: random.Random, count: int, **choices) -> list[dict]:
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]


def edge_case_timestamps() -> list:
    """Return timestamps on and around the boundaries of days, months, DST transitions and rule windows."""
    days = [
        datetime(2025, 9, 7),
        datetime(2025, 11, 6),
        datetime(2026, 1, 1),
        datetime(2026, 4, 1),
    ]
    days += [
        datetime(2026, 4, 5),
        datetime(2026, 6, 1),
        datetime(2026, 6, 30, 18),
        datetime(2026, 7, 2),
    ]
    offsets = (-600.000001, -1, 0, 0.000001, 300, 600, 600.000001, 1200, 43200, 64800)
    placeholders = [None, None, datetime.min, datetime(1970, 1, 1), datetime.max]
    return [
        *placeholders,
        *(day + timedelta(seconds=offset) for day in days for offset in offsets),
    ]


def generate_edge_case_transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate transactions, skewed so that about a third belong to account 1."""
    return _random_rows(
        rng,
        count,
        account_id=[1] * 42 + list(range(2, 86)),
        category_id=[None, 1, 2, 3, 4, 99],
        txn_date=edge_case_timestamps(),
        amount=[
            "-50",
            "0",
            "0.01",
            "10",
            "10",
            "100",
            "100",
            "100",
            "150",
            "500",
            "500.01",
            "1234567.89",
        ],
        txn_type=["DEBIT", "CREDIT"],
        description=[
            None,
            "",
            "NULL",
            'a "quoted", line\r\nbreak\\',
            " padded ",
            "支払い",
        ],
        reference_id=[None] * 50
        + ["", "NONE"] * 10
        + [f"R{number}" for number in range(count // 3)],
        merchant_name=[
            None,
            "AAA Inc",
            "aaa inc",
            "Shared",
            "XXX Inc",
            "UNPRICED Inc",
            "Shop",
            "Shop ",
        ],
        merchant_country=["US"] * 8 + [None, "", "us", "FR", "FR"],
        channel=[None, *schema.CHANNELS],
        status=["COMPLETED"] * 8 + [None, "FAILED", "PENDING"],
    )


def _random_payload(rng: random.Random, table: schema.Table) -> str | None:
    valid_values_by_type = {
        "bigint": range(1, 25),
        "int": [0, 45, "7"],
        "decimal": [12.5, "0.005", -3, "-0.004", 1e3, "+7.25"],
        "boolean": [True, 0, "1", "false"],
        "date": ["2024-02-29", "2025-09-07"],
        "timestamp_ntz": ["2025-09-07", "2025-12-31 23:59:59", "2026-06-30 09:00:00"],
    }
    invalid_values = [
        None,
        "",
        " 1",
        "1,5",
        2.5,
        "2025-02-29",
        "2026-01-01 24:00:00",
        "1e30",
        "TRUE",
        "é" * 160,
    ]
    payload = {}
    for field in table.fields:
        valid_values = (
            field.allowed
            or valid_values_by_type.get(field.type.partition("(")[0])
            or [f"{rng.randrange(70)}"]
        )
        if rng.random() < (0.98 if field.required else 0.7):
            payload[field.name] = rng.choice(
                valid_values if rng.random() < 0.95 else invalid_values
            )
    return _maybe_corrupt_json(rng, payload)


def _maybe_corrupt_json(rng: random.Random, payload) -> str | None:
    text = json.dumps(payload)
    return (
        text
        if rng.random() < 0.9
        else rng.choice([None, "", "null", "{}", f"[{text}]", text[:-1], f"{text} x"])
    )


def _random_response(rng: random.Random) -> dict:
    def random_price():
        return rng.choice(
            ["1250.005", "0.0000005", "-3", "0", 17.25, "99.994999", "2e2"] * 4
            + [None, "n/a", [1]]
        )

    days = [f"2026-06-{rng.randint(1, 31):02d}" for _ in range(rng.choice([0, 3, 35]))]
    quote = {
        "05. price": random_price(),
        "06. volume": rng.choice(["12", 7, "1.0"]),
        "08. previous close": random_price(),
    }
    quote |= {
        "09. change": random_price(),
        "10. change percent": rng.choice(["1.5%", "-1.500001%", "0%", "%2.005%%"]),
    }
    bars = {
        f"{day} 10:00:00": {
            n: random_price() for n in ("1. open", "2. high", "3. low", "4. close")
        }
        for day in days
    }
    points = [
        rng.choice(
            [{"time": f"{day}T00:00:00Z", "price": random_price()}] * 9 + [None, 5]
        )
        for day in days
    ]
    feed, symbols, payload = rng.choice(
        [
            (
                "quote",
                (*_STOCKS[:3], "XXX"),
                {"Global Quote": rng.choice([quote] * 6 + [{}, "busy"])},
            ),
            (
                "spot",
                (*_COINS[:2], "AAA", "NEW"),
                {
                    "data": {
                        "amount": random_price(),
                        "currency": rng.choice(["USD", "", None]),
                    }
                },
            ),
            ("intraday", _STOCKS, {"Time Series (60min)": bars}),
            ("history", ("XXX", "ZZZ"), {"data": {"prices": points}}),
            (
                "overview",
                _STOCKS,
                {
                    "Symbol": rng.choice(["A", None]),
                    "Description": "😀" * 130,
                    "PERatio": None,
                },
            ),
        ]
    )
    fetched_at = rng.choice(["2026-06-29", "2026-06-30"])
    return {
        "feed": feed,
        "symbol": rng.choice(symbols),
        "fetched_at": fetched_at,
        "payload": _maybe_corrupt_json(rng, payload),
    }


def _random_recurring_charges(rng: random.Random) -> list[dict]:
    """Generate a series of charges with gaps on and around the boundaries of one billing cadence."""
    gaps = rng.choice(
        [(6, 7, 8, 9), (11, 12, 16, 16), (27, 30, 34, 35), (0, 85, 97, 97), (358, 372)]
    )
    merchant = rng.choice([None, " ", "Shop", "Étoile", "支払い"])
    account_id = rng.choice([None, 999, *range(1, 60)])
    charged_at = datetime(2026, 6, 30, 18) - timedelta(
        days=rng.choice([-1, 0, 16, 17, 68, 69])
    )
    charges = _random_rows(
        rng,
        rng.randint(2, 9),
        merchant_name=[merchant, merchant and f" {merchant.upper()}"],
        amount=["9.99"] * 12 + ["12", "12", "0", "-5", None],
        status=["COMPLETED"] * 20 + ["FAILED", None],
    )
    for charge in charges:
        charge.update(account_id=account_id, charged_at=charged_at)
        charged_at -= timedelta(days=rng.choice(gaps))
    return charges


def _with_duplicate_deliveries(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    with_ids = [
        {id_column: 3 * position, **row} for position, row in enumerate(rows, start=1)
    ]
    with_duplicates = with_ids + rng.choices(with_ids, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    flags = [True, True, True, False, None]
    transactions = generate_edge_case_transactions(rng, 1200)
    targets = [*schema.LEDGER_TABLES * 4, schema.TRADES]
    foreign_keys = {
        "customer_id": [None, *range(1, 45)],
        "account_id": [None, *range(1, 86)],
        "category_id": [None, 1, 2, 99],
    }
    opened_dates = [
        None,
        "2019-06-30",
        "2019-07-01",
        "2021-06-30",
        "2023-07-01",
        "2025-06-30",
        "2025-09-07",
        "2027-01-01",
    ]
    tables = {
        "customers": [
            {"email": str(position), **row}
            for position, row in enumerate(
                _random_rows(
                    rng,
                    40,
                    full_name=["Ann", " Ann", 'Ø, "Jr"'],
                    credit_limit=[None, 0, -100, 1000, 3000],
                    is_active=flags,
                )
            )
        ],
        "accounts": [{}]
        + _random_rows(
            rng,
            79,
            customer_id=range(1, 44),
            account_type=schema.ACCOUNT_TYPES,
            balance=[
                None,
                "0",
                "-100",
                "-300",
                "-300.01",
                "999.99",
                "1000",
                "1500",
                "50000",
                "9999999999999.99",
            ],
            opened_date=opened_dates,
            is_active=flags,
        ),
        "categories": [
            {},
            {"category_name": "é"},
            {"category_type": "INCOME", "category_name": "Crypto"},
            {"category_name": "7"},
        ],
        "ledger_transactions": [
            *transactions,
            *rng.choices(transactions[:20], k=30),
            {"merchant_name": "Shared", "market_notes": ""},
        ],
        "loan_payments": _random_rows(
            rng,
            90,
            account_id=range(1, 86),
            due_date=[
                date(2025, 8, 1),
                date(2025, 12, 31),
                date(2026, 1, 1),
                date(2026, 9, 1),
            ],
            amount_paid=[None, 0, 100, 120],
            status=[None, "PAID", *schema.PAYMENT_STATUSES],
            days_late=[None, -1, 0, 0, 1, 29, 30, 59, 60],
        ),
        "ledger_inbox": _with_duplicate_deliveries(
            rng,
            "record_id",
            [
                {
                    "target_table": table.name,
                    "payload": _random_payload(rng, table),
                    **_random_rows(rng, 1, **foreign_keys)[0],
                }
                for table in rng.choices(targets, k=300)
            ],
        ),
        "legacy_rows": [
            {"source_table": t.name, "payload": _random_payload(rng, t)}
            for t in rng.choices(targets, k=300)
        ],
        "market_responses": _with_duplicate_deliveries(
            rng, "response_id", [_random_response(rng) for _ in range(200)]
        ),
        "instruments": [
            {
                "symbol": symbol,
                "asset_class": "STOCK" if symbol in _STOCKS else "CRYPTO",
                "list_order": rng.randrange(3),
            }
            | ({"merchant_name": "Shared"} if symbol in ("BBB", "CCC", "YYY") else {})
            for symbol in _STOCKS + _COINS
        ],
        "trades": _with_duplicate_deliveries(
            rng,
            "trade_id",
            _random_rows(
                rng,
                400,
                account_id=[1] * 60 + [None, *range(2, 86)],
                symbol=[None, "aaa", "XXX", *_STOCKS, *_COINS],
                side=["BUY", "SELL"] * 4 + ["buy", None],
                quantity=[
                    None,
                    "-1",
                    "0",
                    "0.000001",
                    "0.25",
                    "1",
                    "10",
                    "2.50005",
                    "900000000000",
                ],
                trade_time=[
                    *edge_case_timestamps()[-30:],
                    None,
                    "2026-06-10",
                    "2026-06-09 23:59:59.999999",
                ],
                fill_price=[None, None, "0", "10.005"],
            ),
        ),
        "fraud_reviews": _random_rows(
            rng,
            60,
            transaction_id=[None, 9999, *range(1, 40)],
            is_confirmed_fraud=[True, False, False, None],
        ),
        "api_run_log": [{"log_id": 4}, {"log_id": 9, "data_source": "Stocks"}],
        "merchant_charges": _with_duplicate_deliveries(
            rng,
            "charge_id",
            [row for _ in range(150) for row in _random_recurring_charges(rng)],
        ),
    }
    return write_input_folder(folder, tables)
