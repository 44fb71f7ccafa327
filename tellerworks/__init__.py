"""Retail-banking analytics on Apache Spark: ledger maintenance, credit scores, fraud rules and reports."""

__version__ = "0.1.0"
