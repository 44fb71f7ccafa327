"""Parse raw price API responses into typed records.

A bad response never fails the job: invalid records are returned as rejects with a reason. Payloads are
parsed where they are read, and redeliveries are deduplicated afterwards on the much narrower result.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.functions.payloads import (
    ISO_INSTANT,
    conversion_sql,
    is_json_object,
    parse_json_map,
    parse_payload,
    parse_nested_json,
    preserve_escaped_quotes,
)
from tellerworks.plans.frames import union_all, with_column_evaluated_once
from tellerworks.plans.reuse import checkpoint
from tellerworks.plans.sizes import repartition_across_cores

PRICE_TYPE = "decimal(18,6)"

# Output column -> JSON field name in the API response.
QUOTE_FIELDS = {
    "price": "05. price",
    "volume": "06. volume",
    "prev_close": "08. previous close",
    "price_change": "09. change",
    "change_pct": "10. change percent",
}
BAR_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
}
# Output column -> (JSON field name, default if missing) for company overviews.
OVERVIEW_FIELDS = {
    "sector": ("Sector", "Technology"),
    "industry": ("Industry", ""),
    "description": ("Description", ""),
    "market_cap": ("MarketCapitalization", "N/A"),
    "pe_ratio": ("PERatio", "N/A"),
}

_RESPONSE_COLUMNS = ("response_id", "feed", "symbol", "fetched_at", "payload")


@dataclass(frozen=True)
class Parsed:
    """A feed's parsed responses or series items, each with typed `values` or a rejection `reason`.

    `heading` holds the SQL expressions for the columns that identify a valid item.
    """

    items: DataFrame
    heading: tuple[str, ...]
    values: tuple[str, ...]

    def computed(self) -> "Parsed":
        """Checkpoint the parsed items so that reading both valid items and rejects does not parse twice."""
        pruned = self.items.withColumn(
            "payload", F.expr("if(reason IS NULL, NULL, payload)")
        )
        return replace(
            self,
            items=checkpoint(
                pruned.select(*_RESPONSE_COLUMNS, "item_number", "reason", *self.values)
            ),
        )

    @property
    def deliveries(self) -> DataFrame:
        """Valid items, including redeliveries. Suitable for aggregations that are unaffected by duplicates."""
        return self.items.where("reason IS NULL").selectExpr(
            *self.heading, *self.values
        )

    @property
    def usable(self) -> DataFrame:
        """Deduplicated valid items."""
        return self.deliveries.distinct()

    @property
    def rejects(self) -> DataFrame:
        """Deduplicated rejected records. `item_number` is null when the whole response is invalid."""
        return (
            self.items.where("reason IS NOT NULL")
            .select(*_RESPONSE_COLUMNS, "item_number", "reason")
            .distinct()
        )


def _filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    return repartition_across_cores(responses.where(f"feed = '{feed}'"))


def _open(
    responses: DataFrame,
    feed: str,
    path: list[str],
    body_schema: str,
    is_series: bool = False,
) -> DataFrame:
    """Parse a feed's responses and extract the `body` at the JSON `path`, or set a rejection `reason`.

    Series items are left as strings, and only those that are JSON objects can be parsed further.
    """
    payload_schema = body_schema
    for name in reversed(path):
        payload_schema = f"struct<`{name}`: {payload_schema}>"
    payload = F.col("payload")
    body = parse_payload(
        preserve_escaped_quotes(payload) if is_series else payload, payload_schema
    )
    for name in path:
        body = body.getField(name)
    body_struct = F.when(is_json_object(payload), F.struct(body.alias("body")))
    reason_sql = (
        "CASE WHEN opened IS NULL THEN 'the payload is not a JSON object'"
        f" WHEN opened.body IS NULL THEN 'the payload holds no {path[-1]}' END"
    )
    parsed = with_column_evaluated_once(
        _filter_by_feed(responses, feed), "opened", body_struct
    )
    return parsed.selectExpr(
        *_RESPONSE_COLUMNS,
        "int(NULL) AS item_number",
        "opened.body",
        f"{reason_sql} AS reason",
    )


def _string_struct_schema(names: Iterable[str]) -> str:
    return "struct<{}>".format(", ".join(f"`{name}`: string" for name in names))


def _convert(df: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
    """Add typed columns from `value_exprs` and set a rejection reason on rows where any of them is null."""
    inline_sql = "inline(array(struct({})))".format(
        ", ".join(f"{sql} AS {name}" for name, sql in value_exprs.items())
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is missing or malformed'"
        for name in value_exprs
    )
    return df.selectExpr("*", inline_sql).withColumn(
        "reason", F.expr(f"coalesce(reason, CASE {null_checks} END)")
    )


def _explode_first_items(df: DataFrame, array_sql: str, max_items: int) -> DataFrame:
    """Explode the first `max_items` array elements into `item` rows. A response with none yields one rejected row."""
    return df.selectExpr(
        *_RESPONSE_COLUMNS,
        "reason",
        f"posexplode_outer(slice({array_sql}, 1, {max_items})) AS (position, item)",
    ).withColumns(
        {
            "item_number": F.expr("position + 1"),
            "reason": F.expr(
                "coalesce(reason, if(position IS NULL, 'the series is empty', NULL))"
            ),
        }
    )


def stock_quotes(responses: DataFrame) -> Parsed:
    """Parse one stock quote per response. All five numeric fields must be present and well formed."""
    raw_exprs = {name: f"body.`{field}`" for name, field in QUOTE_FIELDS.items()}
    raw_exprs["change_pct"] = f"btrim({raw_exprs['change_pct']}, '%')"
    value_exprs = {
        name: conversion_sql(
            raw_exprs[name], "bigint" if name == "volume" else PRICE_TYPE
        )
        for name in raw_exprs
    }
    quotes = _convert(
        _open(
            responses,
            "quote",
            ["Global Quote"],
            _string_struct_schema(QUOTE_FIELDS.values()),
        ),
        value_exprs,
    )
    value_columns = ("price", "price_change", "change_pct", "volume", "prev_close")
    return Parsed(quotes, ("response_id", "symbol", "fetched_at"), value_columns)


def crypto_spot(responses: DataFrame) -> Parsed:
    """Parse one spot price per response, leaving the currency unchanged."""
    bodies = _open(
        responses, "spot", ["data"], _string_struct_schema(["amount", "currency"])
    )
    prices = _convert(
        bodies,
        {
            "price": conversion_sql("body.amount", PRICE_TYPE),
            "currency": "body.currency",
        },
    )
    return Parsed(
        prices, ("response_id", "symbol AS coin", "fetched_at"), ("price", "currency")
    )


def intraday_bars(
    responses: DataFrame, interval: str = "60min", max_bars: int = 20
) -> Parsed:
    """Parse the first `max_bars` bars of each response in document order. Malformed bars count in the numbering."""
    bodies = _open(
        responses,
        "intraday",
        [f"Time Series ({interval})"],
        "map<string,string>",
        is_series=True,
    )
    items = _explode_first_items(bodies, "map_entries(body)", max_bars).withColumn(
        "payload", F.col("item.value")
    )
    parsed = with_column_evaluated_once(
        items,
        "bar",
        parse_nested_json(F.col("payload"), _string_struct_schema(BAR_FIELDS.values())),
    )
    price_exprs = {
        name: conversion_sql(f"bar.`{field}`", PRICE_TYPE)
        for name, field in BAR_FIELDS.items()
    }
    typed_bars = _convert(
        parsed, {"bar_time": conversion_sql("item.key", "timestamp_ntz"), **price_exprs}
    )
    return Parsed(
        typed_bars,
        ("response_id", "symbol", "item_number AS bar_number"),
        ("bar_time", *price_exprs),
    )


def crypto_history(responses: DataFrame, max_points: int = 30) -> Parsed:
    """Parse the first `max_points` prices of each response in array order. Malformed points count in the numbering."""
    bodies = _open(
        responses, "history", ["data", "prices"], "array<string>", is_series=True
    )
    items = _explode_first_items(bodies, "body", max_points).withColumn(
        "payload", F.col("item")
    )
    parsed = with_column_evaluated_once(
        items,
        "point",
        parse_nested_json(F.col("payload"), _string_struct_schema(["time", "price"])),
    )
    value_exprs = {
        "price_time": conversion_sql("point.time", ISO_INSTANT),
        "price": conversion_sql("point.price", PRICE_TYPE),
    }
    key_exprs = (
        "response_id",
        "symbol AS coin",
        "fetched_at",
        "item_number AS point_number",
    )
    return Parsed(_convert(parsed, value_exprs), key_exprs, tuple(value_exprs))


def company_overview(responses: DataFrame, max_description_length: int = 120) -> Parsed:
    """Parse company details from each response that has a `Symbol` field, truncating the description."""
    parsed = with_column_evaluated_once(
        _filter_by_feed(responses, "overview"),
        "members",
        parse_json_map(F.col("payload")),
    )
    value_exprs = {
        name: f"coalesce(members['{field}'], '{default}')"
        for name, (field, default) in OVERVIEW_FIELDS.items()
    }
    value_exprs["description"] = (
        f"left({value_exprs['description']}, {max_description_length})"
    )
    reason_sql = (
        "CASE WHEN members IS NULL THEN 'the payload is not a JSON object'"
        " WHEN members['Symbol'] IS NULL THEN 'the payload holds no Symbol' END"
    )
    select_exprs = (f"{sql} AS {name}" for name, sql in value_exprs.items())
    items = parsed.selectExpr(
        *_RESPONSE_COLUMNS,
        "int(NULL) AS item_number",
        f"{reason_sql} AS reason",
        *select_exprs,
    )
    return Parsed(items, ("response_id", "symbol", "fetched_at"), tuple(value_exprs))


def feed_health(responses: DataFrame) -> DataFrame:
    """Summarize response quality per feed and symbol.

    Report the number of distinct responses, how many had no valid items, and the times of the latest fetch and the
    latest usable fetch.
    """
    parsers = (
        stock_quotes,
        intraday_bars,
        company_overview,
        crypto_spot,
        crypto_history,
    )
    response_key = ["feed", "symbol", "response_id", "fetched_at"]
    return (
        union_all(
            parse(responses).items.select(*response_key, "reason") for parse in parsers
        )
        .groupBy(response_key)
        .agg(F.expr("bool_or(reason IS NULL) AS is_usable"))
        .groupBy("feed", "symbol")
        .agg(
            F.count("*").alias("responses"),
            F.expr("count_if(NOT is_usable) AS unusable"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.expr("max(fetched_at) FILTER (WHERE is_usable) AS last_usable_at"),
        )
    )
