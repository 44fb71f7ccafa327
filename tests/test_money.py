"""Tests for monetary arithmetic, using exact fractions as the reference."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tellerworks.functions.money import (
    format_dollars,
    percent,
    percent_at_most,
    ratio,
    ratio_sort_key,
)
from tellerworks.operators.savings import savings_projection
from tellerworks.plans.frames import literal_rows
from tests.rows import bank, values


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(-unscaled if value < 0 else unscaled, 10**scale)


@pytest.fixture(scope="module")
def pairs(spark):
    """Return numerator/denominator pairs with many rounding ties, near ties and nearly equal ratios."""
    rng = random.Random(3)
    cents = [
        (rng.randint(-2000, 2000), rng.choice([-400, -3, 0, 7, 800, 2000]))
        for _ in range(300)
    ]
    large_amount = 10**19 + 600
    cents += [
        (sign * (large_amount * 201 // 200 + offset), large_amount)
        for offset in (-1, 0, 1)
        for sign in (-1, 1)
    ]
    cents += [(large_amount + step, large_amount + step + 1) for step in range(5)]
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    return literal_rows(spark, rows, "top decimal(20,2), bottom decimal(20,2)")


def test_ratios_are_rounded_once_half_away_from_zero(pairs):
    numerator_col = F.col("top")
    denominator_col = F.col("bottom")
    ratios_df = pairs.select(
        "*",
        ratio(numerator_col, denominator_col, 2),
        percent(numerator_col, denominator_col, 1),
        percent_at_most(numerator_col, denominator_col, 50),
    )
    for numerator, denominator, quotient, pct, is_within_limit in values(ratios_df):
        if denominator == 0:
            assert (quotient, pct) == (None, None)
        else:
            exact_ratio = Fraction(numerator) / Fraction(denominator)
            assert (quotient, pct, is_within_limit) == (
                round_half_up(exact_ratio, 2),
                round_half_up(100 * exact_ratio, 1),
                exact_ratio <= 0.5,
            )


def test_sort_key_preserves_exact_ratio_order_and_ties(pairs):
    sort_keys_df = pairs.where("bottom != 0").select(
        "*", F.array(*ratio_sort_key(F.col("top"), F.col("bottom")))
    )
    sorted_ratios = sorted(
        {
            (tuple(key), Fraction(numerator) / Fraction(denominator))
            for numerator, denominator, key in values(sort_keys_df)
        }
    )
    assert [exact_ratio for _, exact_ratio in sorted_ratios] == sorted(
        {exact_ratio for _, exact_ratio in sorted_ratios}
    )
    assert len({key for key, _ in sorted_ratios}) == len(sorted_ratios)


def test_format_dollars(spark):
    amounts = [
        (Decimal(text),)
        for text in ("-7315.245", "-0.004", "999.995", "123456789012.345")
    ]
    df = literal_rows(spark, amounts, "amount decimal(18,6)")
    assert values(
        df.select(
            format_dollars(F.col("amount")),
            format_dollars(F.col("amount"), commas=True),
        )
    ) == [
        ("$-7315.25", "$-7,315.25"),
        ("$0.00", "$0.00"),
        ("$1000.00", "$1,000.00"),
        ("$123456789012.35", "$123,456,789,012.35"),
    ]


@pytest.mark.parametrize(("rate", "months"), [(3.5, 12), (12, 72), (0, 2)])
def test_compound_interest_is_exact_in_every_month(spark, rate, months):
    rng = random.Random(5)
    balances = ["0.01", "1500", "28800", "69120000", "9999999999999.99"]
    balances += [Decimal(rng.randrange(1, 10**15)).scaleb(-2) for _ in range(50)]
    tables = bank(
        spark,
        customers=[{}],
        accounts=[{"account_type": "SAVINGS", "balance": b} for b in balances],
    )
    projection_df = savings_projection(tables.accounts, tables.customers, rate, months)
    rows = values(projection_df, "principal", "month_number", "projected_balance")
    assert len(rows) == len(balances) * months
    for principal, month, balance in rows:
        assert balance == round_half_up(
            Fraction(principal) * (1 + Fraction(rate) / 1200) ** month, 2
        )
