"""Exact arithmetic and formatting for monetary amounts.

Spark rounds a decimal quotient to a fixed scale, so rounding it again can cause a double-rounding
error. These functions verify a quotient by multiplying back, and round half away from zero.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(20,2)"

_LIMB_BASE = 10**9


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    ).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column, scale: int, times: int = 1) -> Column:
    """Return `times * numerator / denominator` rounded to `scale` decimal places, or null if the denominator is 0."""
    result_type = f"decimal(20,{scale})"
    unit = Decimal(1).scaleb(-scale)
    dividend = (numerator * F.lit(Decimal(times))).cast("decimal(26,2)")
    quotient = F.try_divide(dividend, denominator).cast(result_type)
    needs_correction = (F.abs(quotient) - F.lit(unit / 2)) * F.abs(denominator) > F.abs(
        dividend
    )
    correction = F.when(
        needs_correction, F.signum(quotient).cast("int") * F.lit(unit)
    ).otherwise(0)
    return (quotient - correction).cast(result_type)


def percent(part: Column, whole: Column, scale: int) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return ratio(part, whole, scale, times=100)


def percent_at_most(part: Column, whole: Column, max_percent: int) -> Column:
    """Check whether the unrounded percentage is at most `max_percent`. `whole` may be negative but not 0."""
    excess = part * 100 - whole * max_percent
    return F.when(whole > 0, excess <= 0).otherwise(excess >= 0)


def ratio_sort_key(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that preserve the exact order and ties of a ratio of totals; null if the denominator is 0.

    The keys hold the integer part and 45 decimal places, computed by long division. Two distinct ratios of
    20-digit numbers always differ within the first 40 decimal places.
    """
    limbs = [F.try_divide(numerator, denominator).cast("decimal(21,0)")]
    for _ in range(3):
        numerator = (numerator - limbs[-1] * denominator).cast(TOTAL_TYPE) * F.lit(
            Decimal(10**15)
        )
        limbs.append(F.try_divide(numerator, denominator).cast("decimal(16,0)"))
    return limbs


def fraction_limbs(factors: Sequence[Fraction]) -> list[list[int]]:
    """Split each positive factor into its integer part and nine-digit fractional limbs for `multiply_by_fraction`.

    The last digit is rounded up, with enough precision that the error cannot push a product across a
    half-cent boundary for any amount below 10^13.
    """
    depth = 2 + math.ceil(
        math.log(max(factor.denominator for factor in factors), _LIMB_BASE)
    )
    scaled_factors = [math.ceil(factor * _LIMB_BASE**depth) for factor in factors]
    return [
        [scaled // _LIMB_BASE**power % _LIMB_BASE for power in range(depth, -1, -1)]
        for scaled in scaled_factors
    ]


def multiply_by_fraction(amount: Column, limbs: Sequence[Column]) -> Column:
    """Multiply a positive amount by a `fraction_limbs` factor using long multiplication, rounding once to cents."""
    half_cents = (amount * 200).cast("bigint")
    high = F.call_function("div", half_cents, F.lit(_LIMB_BASE))
    low = half_cents % _LIMB_BASE
    integer_part, *fractional_limbs = limbs
    carry = F.lit(0)
    for limb in reversed(fractional_limbs):
        carry = high * limb + F.call_function(
            "div", low * limb + carry, F.lit(_LIMB_BASE)
        )
    return (amount * integer_part + carry * F.lit(Decimal("0.005"))).cast(TOTAL_TYPE)


def format_dollars(amount: Column, commas: bool = False) -> Column:
    """Format an amount as `$1250.00`, or `$1,250.00` with `commas`. The minus sign follows the dollar sign."""
    rounded = amount.cast("decimal(30,2)")
    return F.concat(
        F.lit("$"), F.format_number(rounded, 2) if commas else rounded.cast("string")
    )
