"""FIFO lot matching of sells to buys, without processing all of an account's trades in a single task.

Within a holding, each trade covers a range of the cumulative quantity on its side (buy or sell). The end of each
range is a lot boundary, and counting the preceding boundaries per side identifies the lot's buy and sell trades.
Both steps use running totals, which scale to holdings of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.money import TOTAL_TYPE
from tellerworks.operators.market.trades import POSTABLE
from tellerworks.plans.joins import lookup_join
from tellerworks.plans.ordering import running_totals
from tellerworks.plans.reuse import materialize

_SIDES = ("buy", "sell")


def realized_gains(priced_trades: DataFrame) -> DataFrame:
    """Compute realized gains from `price_trades` output, with one row per matched lot or unmatched remainder.

    Trades are ordered by time (nulls first), then by ID. A sell may precede its matching buy. Cost and proceeds
    are prorated from each trade's amount and rounded to cents.
    """
    trades = materialize(_with_cumulative_quantities(priced_trades))
    boundaries = trades.groupBy("holding", "end").agg(
        *(F.count_if(F.col("side") == side).alias(f"{side}s") for side in _SIDES),
        F.max("matched").alias("matched"),
    )
    running_counts = running_totals(
        boundaries,
        "holding",
        ["end"],
        {f"{side}s_ended": F.col(f"{side}s") for side in _SIDES},
    )
    trade_number_exprs = (
        f"{side}s_ended - {side}s + 1 AS {side}_number" for side in _SIDES
    )
    lots = base_lots = materialize(
        running_counts.selectExpr("holding", "end", "matched", *trade_number_exprs)
    )
    for side in _SIDES:
        side_trades = trades.where(F.col("side") == side).selectExpr(
            "holding", f"{side}_number", f"trade AS {side}"
        )
        lots = lookup_join(
            lots,
            side_trades,
            ["holding", f"{side}_number"],
            "left",
            spread_by="end",
            drawn_from=base_lots,
        )

    quantity = F.expr(
        "CAST(end - greatest(buy.start, sell.start, if(end > matched, matched, 0)) AS decimal(18,6))"
    )
    return lots.withColumn("quantity", quantity).selectExpr(
        "holding.*",
        "buy.trade_id AS buy_trade_id",
        "sell.trade_id AS sell_trade_id",
        "quantity",
        f"{_prorated_amount_sql('buy')} AS cost",
        f"{_prorated_amount_sql('sell')} AS proceeds",
        f"CAST(proceeds - cost AS {TOTAL_TYPE}) AS gain",
        "datediff(sell.day, buy.day) AS holding_days",
    )


def _with_cumulative_quantities(priced_trades: DataFrame) -> DataFrame:
    """Add each trade's per-side sequence number and cumulative quantity `end`, and its holding's `matched` quantity."""
    trades = priced_trades.where(POSTABLE).selectExpr(
        "struct(account_id, symbol) AS holding",
        "lower(side) AS side",
        "trade_id",
        "trade_time",
        "quantity",
        "amount",
    )
    increments = {
        f"{side}_end": F.expr(f"if(side = '{side}', quantity, 0)") for side in _SIDES
    }
    increments |= {f"{side}_number": F.expr(f"int(side = '{side}')") for side in _SIDES}
    return running_totals(
        materialize(trades), "holding", ["trade_time", "trade_id"], increments
    ).selectExpr(
        "holding",
        "side",
        "buy_number",
        "sell_number",
        "least(buy_end_total, sell_end_total) AS matched",
        "if(side = 'buy', buy_end, sell_end) AS end",
        "struct(trade_id, date(trade_time) AS day, quantity, amount, end - quantity AS start) AS trade",
    )


def _prorated_amount_sql(trade_col: str) -> str:
    """Build SQL for the lot's prorated share of a trade's amount.

    Integer division in cents avoids precision loss, and halves round away from zero.
    """
    amount = f"{trade_col}.amount"
    trade_quantity = f"{trade_col}.quantity"
    cents = f"({amount} * 200 * quantity + int(sign({amount})) * {trade_quantity}) div (2 * {trade_quantity})"
    return f"CAST({cents} * 0.01 AS decimal(12,2))"
