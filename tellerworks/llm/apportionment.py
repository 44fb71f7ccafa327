"""Apportionment methods built on native Spark functions. Input DataFrames have one row per party."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    parties: DataFrame, total: Column, weight: Column, cap: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with each party's share of `total` by `weight`, redistributing any excess over its `cap`.

    All uncapped parties get the same rate per unit of weight. Parties reach their caps in order of `cap / weight`,
    so that rate is the maximum, over all prefixes of this order, of the rate left after capping the prefix.
    """
    cap_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), cap)
    preceding_caps = F.sum(cap).over(
        cap_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum(weight).over(
        cap_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum(weight).over(Window.partitionBy()) - F.zeroifnull(
        preceding_weight
    )
    rate = F.when(
        weight > 0, F.try_divide(total - F.zeroifnull(preceding_caps), remaining_weight)
    )
    share = F.least(
        cap, weight * F.zeroifnull(F.max("_level").over(Window.partitionBy()))
    )
    return parties.withColumn("_level", rate).select(
        *parties.columns, share.cast("double").alias(output_col)
    )


def allocate_sainte_lague(
    parties: DataFrame,
    party_col: str,
    votes: Column,
    seats: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the number of `seats` each party wins by the Sainte-Lague quotients `votes / (2k + 1)`.

    Seats are allocated per `within` group, and ties go to the lower `party_col` value. The method is equivalent to
    rounding scaled shares, with a total rounding error of at most half a seat per party. That leaves only a few
    seats per party undecided, and only their quotients are ranked, regardless of the total number of seats.
    """
    group_window = Window.partitionBy(*within)
    share = F.zeroifnull(F.try_divide(votes, F.sum(votes).over(group_window)))
    rounding_margin = F.count("*").over(group_window) / 2
    with_bounds = parties.withColumns(
        {
            "_sure": F.greatest(
                F.floor(share * (seats - rounding_margin) - 0.5), F.lit(0)
            ),
            "_most": F.floor(share * (seats + rounding_margin) + 0.5),
        }
    )
    candidate_seats = with_bounds.withColumn(
        "_open", seats - F.sum("_sure").over(group_window)
    ).withColumn("_held", F.explode(F.sequence("_sure", "_most")))
    by_quotient = group_window.orderBy(
        (votes / (2 * F.col("_held") + 1)).desc(), party_col, "_held"
    )
    return (
        candidate_seats.withColumn(
            "_wins", (F.row_number().over(by_quotient) <= F.col("_open")) & (votes > 0)
        )
        .groupBy(*parties.columns)
        .agg((F.min("_sure") + F.count_if("_wins")).alias(output_col))
    )
