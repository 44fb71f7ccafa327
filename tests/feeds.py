"""Builders for inbox records and price responses. All symbols and values are synthetic test data."""

import json

from tellerworks.schema import TRANSACTIONS
from tests.rows import bank

INSTRUMENTS = [
    {"symbol": "ABC"},
    {"symbol": "DEF"},
    {"symbol": "XYZ", "asset_class": "CRYPTO"},
]


def make_quote_response(symbol: str, price: str, change_pct: str = "0") -> dict:
    quote_fields = {
        "05. price": price,
        "06. volume": "1",
        "08. previous close": "1",
        "09. change": "0",
    }
    payload = {"Global Quote": {**quote_fields, "10. change percent": f"{change_pct}%"}}
    return {"feed": "quote", "symbol": symbol, "payload": json.dumps(payload)}


def make_spot_response(price: str) -> dict:
    return {
        "feed": "spot",
        "symbol": "XYZ",
        "payload": json.dumps({"data": {"amount": price, "currency": "USD"}}),
    }


def history(*points: tuple[str, str]) -> dict:
    prices = [{"time": f"2026-06-{time}Z", "price": price} for time, price in points]
    return {
        "feed": "history",
        "symbol": "XYZ",
        "payload": json.dumps({"data": {"prices": prices}}),
    }


def make_trading_tables(spark, responses, trades=(), transactions=()):
    rows_by_table = {
        "instruments": INSTRUMENTS,
        "market_responses": responses,
        "trades": trades,
    }
    return bank(spark, transactions, customers=[{}], accounts=[{}], **rows_by_table)


def make_inbox_transaction(
    record_id: int, account_id: int = 1, **payload_fields
) -> dict:
    payload = json.dumps({"amount": 5, "txn_type": "DEBIT", **payload_fields})
    return {
        "record_id": record_id,
        "target_table": TRANSACTIONS.name,
        "account_id": account_id,
        "payload": payload,
    }
