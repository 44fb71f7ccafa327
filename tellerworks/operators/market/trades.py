"""Convert executed trades to ledger postings and aggregate them into positions."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.labels import first_match, format_message
from tellerworks.functions.money import format_dollars, total
from tellerworks.operators.market.prices import Market, with_historic_price
from tellerworks.plans.joins import lookup_join, filter_unprocessed, with_exists_flag
from tellerworks.schema import ASSET_CLASSES, CRYPTO, HOME_COUNTRY, STOCK, TRADES


class BookingConfig(NamedTuple):
    """Ledger categories and formatting for the trades of one asset class."""

    buy_category: str
    sell_category: str
    city: str
    description: str
    price_commas: bool


BOOKINGS = {
    STOCK: BookingConfig(
        "Investments",
        "Dividends",
        "New York",
        "{side} {quantity} shares of {symbol} @ {price}",
        False,
    ),
    CRYPTO: BookingConfig(
        "Crypto", "Crypto Sale", "Online", "{side} {quantity} {symbol} @ {price}", True
    ),
}

POSTABLE = "skip_reason IS NULL"


def trade_categories(
    asset_classes: Collection[str] = ASSET_CLASSES,
) -> list[tuple[str, str]]:
    """Return the (name, type) of each category required to post trades in `asset_classes`."""
    bookings = (
        booking
        for asset_class, booking in BOOKINGS.items()
        if asset_class in asset_classes
    )
    return [
        pair
        for b in bookings
        for pair in ((b.buy_category, "EXPENSE"), (b.sell_category, "INCOME"))
    ]


def eligible_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the accounts eligible to trade: active checking and savings accounts with a matching customer."""
    deposits = accounts.where("is_active AND account_type IN ('CHECKING', 'SAVINGS')")
    eligible = lookup_join(
        deposits,
        customers.select("customer_id"),
        "customer_id",
        "left_semi",
        spread_by="account_id",
    )
    return eligible.select("account_id", "customer_id", "account_type", "balance")


def price_trades(
    trades: DataFrame,
    market: Market,
    eligible: DataFrame,
    posted: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate trades and add `amount`, `shown_price` and, for those that cannot be posted, a `skip_reason`.

    Stock trades use the fill price, falling back to the latest quote. Crypto trades use the price as of the
    trade time, falling back to the latest spot price. Trades in an asset class that `market` does not cover
    are excluded, as are those whose id is in `posted`.
    """
    unit_price = F.coalesce("fill_price", "price")
    shown_price = F.col("price")
    candidates = trades.distinct()
    if posted is not None:
        candidates = filter_unprocessed(
            candidates, posted, "trade_id", drawn_from=trades
        )
    if CRYPTO in market.asset_classes:
        candidates = with_historic_price(candidates, market.history)
        crypto_price = F.when(
            F.col("asset_class") == CRYPTO, F.coalesce("historic_price", "price")
        )
        unit_price = crypto_price.otherwise(unit_price)
        shown_price = crypto_price.otherwise(shown_price)

    instruments = market.instruments.join(
        market.prices.select("symbol", "price"), "symbol", "left"
    )
    quoted = lookup_join(
        candidates,
        instruments,
        "symbol",
        "left",
        spread_by="trade_id",
        drawn_from=trades,
        measure=True,
    )
    in_scope = quoted.where(
        F.isnull("asset_class") | F.col("asset_class").isin(market.asset_classes)
    )
    with_eligibility = with_exists_flag(
        in_scope,
        eligible,
        "account_id",
        "is_eligible",
        spread_by="trade_id",
        drawn_from=trades,
        usually=True,
    )
    skip_reason = first_match(
        (F.expr("NOT is_eligible"), "the account is not eligible"),
        (
            F.expr("(side IN ('BUY', 'SELL')) IS NOT TRUE"),
            "the side is neither BUY nor SELL",
        ),
        (F.expr("(quantity > 0) IS NOT TRUE"), "the quantity is not positive"),
        (F.isnull("asset_class"), "the symbol is not listed"),
        (F.isnull("price"), "the instrument has no price"),
        (F.isnull("amount"), "the amount is too large for the ledger"),
    )
    amount = (F.col("quantity") * unit_price).try_cast("decimal(12,2)")
    return with_eligibility.withColumns(
        {"amount": amount, "shown_price": shown_price}
    ).select(
        *TRADES.columns,
        "asset_class",
        "merchant_name",
        "shown_price",
        "amount",
        skip_reason.alias("skip_reason"),
    )


def skipped_trades(priced_trades: DataFrame) -> DataFrame:
    """Return the trades that cannot be posted, with their original columns and the skip reason."""
    return priced_trades.where(f"NOT ({POSTABLE})").selectExpr(
        *TRADES.columns, "skip_reason AS reason"
    )


def postings(priced_trades: DataFrame) -> DataFrame:
    """Build one completed ledger posting per postable trade: a debit for a purchase, a credit for a sale."""
    is_buy = F.expr("side = 'BUY'")
    template_args = {
        "side": F.col("side"),
        "symbol": F.col("symbol"),
        "quantity": F.regexp_replace(
            F.col("quantity").cast("string"), r"(\.\d+?)0+$", "$1"
        ),
    }

    def build_booking_struct(booking: BookingConfig) -> Column:
        price = format_dollars(F.col("shown_price"), booking.price_commas)
        return F.struct(
            F.when(is_buy, booking.buy_category)
            .otherwise(booking.sell_category)
            .alias("category_name"),
            format_message(booking.description, price=price, **template_args).alias(
                "description"
            ),
            F.lit(booking.city).alias("merchant_city"),
        )

    details = first_match(
        *(
            (F.col("asset_class") == name, build_booking_struct(booking))
            for name, booking in BOOKINGS.items()
        )
    )
    return (
        priced_trades.where(POSTABLE)
        .withColumn("booked", details)
        .selectExpr(
            "trade_id",
            "account_id",
            "booked.category_name",
            "trade_time AS txn_date",
            "amount",
            "if(side = 'BUY', 'DEBIT', 'CREDIT') AS txn_type",
            "booked.description",
            "merchant_name",
            "booked.merchant_city",
            f"'{HOME_COUNTRY}' AS merchant_country",
            "'ONLINE' AS channel",
            "'COMPLETED' AS status",
            "asset_class",
        )
    )


def positions(priced_trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute net positions per account and instrument, valued at the latest price. Includes short positions."""
    holdings = (
        priced_trades.where(POSTABLE)
        .groupBy("account_id", "symbol", "asset_class")
        .agg(
            F.count("*").alias("trades"),
            F.expr("sum(if(side = 'BUY', quantity, -quantity)) AS net_quantity"),
            total(F.expr("if(side = 'BUY', amount, -amount)")).alias("net_invested"),
        )
    )
    # Value whole and fractional units separately to keep a scale of 12 within the 38-digit decimal precision limit.
    whole_units = "CAST(net_quantity AS decimal(22,0))"
    exact_value = f"CAST({whole_units} * price AS decimal(37,12)) + CAST(net_quantity - {whole_units} AS decimal(7,6)) * price"
    market_value = f"CAST({exact_value} AS decimal(28,2))"
    return (
        lookup_join(
            holdings, prices.select("symbol", "price"), "symbol", spread_by="account_id"
        )
        .selectExpr(*holdings.columns, f"{market_value} AS market_value")
        .selectExpr("*", "CAST(market_value - net_invested AS decimal(28,2)) AS gain")
    )
