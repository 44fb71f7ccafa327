"""Market data operators: price feed parsing, trade pricing and transaction notes."""
