"""DuckDB SQL for the market data, trade and enrichment queries."""

from tellerworks.queries.sql_terms import (
    AS_OF,
    converted,
    dollars,
    json_object,
    rounded,
    stacked,
)


def _responses_sql(feed: str) -> str:
    deduplicated_sql = f"SELECT DISTINCT * FROM market_responses WHERE feed = '{feed}'"
    return f"(SELECT *, {json_object('payload')} AS doc FROM ({deduplicated_sql}))"


def _json_text(json_expr: str, *path: str) -> str:
    return f"json_extract_string({json_expr}, '/{'/'.join(path)}')"


def _cast_price(raw_expr: str) -> str:
    return converted(raw_expr, "decimal(18,6)")


def _drop_null_rows(source_sql: str) -> str:
    return f"FROM ({source_sql}) WHERE COLUMNS(*) IS NOT NULL"


def _quote_field(field_name: str) -> str:
    return _json_text("doc", "Global Quote", field_name)


_CHANGE_PCT = f"trim({_quote_field('10. change percent')}, '%')"

STOCK_QUOTES = _drop_null_rows(f"""
SELECT response_id, symbol, fetched_at, {_cast_price(_quote_field("05. price"))} AS price,
       {_cast_price(_quote_field("09. change"))} AS price_change, {_cast_price(_CHANGE_PCT)} AS change_pct,
       {converted(_quote_field("06. volume"), "bigint")} AS volume, {_cast_price(_quote_field("08. previous close"))} AS prev_close
FROM {_responses_sql("quote")}
""")

CRYPTO_SPOT = _drop_null_rows(f"""
SELECT response_id, symbol AS coin, fetched_at, {_cast_price(_json_text("doc", "data", "amount"))} AS price,
       {_json_text("doc", "data", "currency")} AS currency
FROM {_responses_sql("spot")}
""")

INTRADAY_BARS = _drop_null_rows(f"""
WITH series AS (
    SELECT *, json_extract(doc, '/Time Series (60min)') AS bars, json_keys(bars)[:20] AS times
    FROM {_responses_sql("intraday")}
), named AS (SELECT *, unnest(times) AS name, generate_subscripts(times, 1) AS place FROM series)
SELECT response_id, symbol, place::INT AS bar_number, {converted("name", "timestamp_ntz")} AS bar_time,
       {_cast_price(_json_text("bar", "1. open"))} AS open_price, {_cast_price(_json_text("bar", "2. high"))} AS high_price,
       {_cast_price(_json_text("bar", "3. low"))} AS low_price, {_cast_price(_json_text("bar", "4. close"))} AS close_price
FROM (SELECT *, json_extract(bars, '/' || name) AS bar FROM named)
""")

_POINT_TIME = rf"regexp_replace(regexp_extract({_json_text('point', 'time')}, '^(.{{10}}T.{{8}})Z$', 1), 'T', ' ')"

CRYPTO_HISTORY = _drop_null_rows(f"""
WITH series AS (SELECT *, json_extract(doc, '$.data.prices[*]')[:30] AS points FROM {_responses_sql("history")})
SELECT response_id, symbol AS coin, fetched_at, place::INT AS point_number,
       {converted(_POINT_TIME, "timestamp_ntz")} AS price_time, {_cast_price(_json_text("point", "price"))} AS price
FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS place FROM series)
""")

COMPANY_OVERVIEW = f"""
SELECT response_id, symbol, fetched_at, coalesce({_json_text("doc", "Sector")}, 'Technology') AS sector,
       coalesce({_json_text("doc", "Industry")}, '') AS industry,
       coalesce({_json_text("doc", "Description")}, '')[:120] AS description,
       coalesce({_json_text("doc", "MarketCapitalization")}, 'N/A') AS market_cap,
       coalesce({_json_text("doc", "PERatio")}, 'N/A') AS pe_ratio
FROM {_responses_sql("overview")} WHERE {_json_text("doc", "Symbol")} IS NOT NULL
"""

_TICKS = stacked(
    f"SELECT *, 'STOCK' AS asset_class FROM ({STOCK_QUOTES})",
    f"SELECT *, coin AS symbol, 'CRYPTO' AS asset_class FROM ({CRYPTO_SPOT})",
)

LATEST_PRICES = f"""
SELECT DISTINCT ON (symbol) * FROM instruments JOIN ({_TICKS}) USING (symbol, asset_class)
ORDER BY fetched_at DESC, response_id DESC
"""

MARKET_SNAPSHOT = f"""
SELECT symbol, asset_class, fetched_at, price,
       if(asset_class = 'STOCK', if(price_change > 0, '▲', '▼'), NULL) AS direction,
       abs(price_change) AS abs_change, change_pct
FROM ({LATEST_PRICES})
"""

ELIGIBLE_ACCOUNTS = """
SELECT account_id, customer_id, account_type, balance FROM accounts SEMI JOIN customers USING (customer_id)
WHERE is_active AND list_contains(['CHECKING', 'SAVINGS'], account_type)
"""

_VALUED_TRADES = f"""
WITH history AS (
    SELECT DISTINCT ON (coin, price_time) coin, price_time, price AS past_price FROM ({CRYPTO_HISTORY})
    ORDER BY fetched_at DESC, response_id DESC, point_number
), offered AS (
    SELECT *, if(asset_class = 'CRYPTO', coalesce(past_price, price), price) AS shown
    FROM (SELECT DISTINCT * FROM trades) JOIN ({LATEST_PRICES}) USING (symbol)
    ASOF LEFT JOIN history ON history.coin = symbol AND trade_time >= price_time
    SEMI JOIN ({ELIGIBLE_ACCOUNTS}) USING (account_id)
    WHERE side IN ('BUY', 'SELL') AND quantity > 0
)
SELECT *, TRY_CAST(round(quantity::DECIMAL(20,6) * if(asset_class = 'STOCK', coalesce(fill_price, shown), shown), 2)
                   AS DECIMAL(12,2)) AS amount,
       rtrim(quantity::VARCHAR, '0') || if(quantity = trunc(quantity), '0', '') AS units
FROM offered WHERE amount IS NOT NULL
"""


def _postings_sql(
    asset_class: str,
    categories: tuple[str, str],
    city: str,
    wording: str,
    use_thousands_separator: bool,
) -> str:
    return f"""
SELECT trade_id, account_id, if(side = 'BUY', '{categories[0]}', '{categories[1]}') AS category_name,
       trade_time AS txn_date, amount, if(side = 'BUY', 'DEBIT', 'CREDIT') AS txn_type,
       format('{wording}', side, units, symbol, {dollars("shown", use_thousands_separator)}) AS description, merchant_name,
       '{city}' AS merchant_city, 'US' AS merchant_country, 'ONLINE' AS channel, 'COMPLETED' AS status
FROM ({_VALUED_TRADES}) WHERE asset_class = '{asset_class}'
"""


POST_STOCK_TRADES = _postings_sql(
    "STOCK", ("Investments", "Dividends"), "New York", "{} {} shares of {} @ {}", False
)
POST_CRYPTO_TRADES = _postings_sql(
    "CRYPTO", ("Crypto", "Crypto Sale"), "Online", "{} {} {} @ {}", True
)
TRADE_POSTINGS = stacked(POST_STOCK_TRADES, POST_CRYPTO_TRADES)

TRADE_POSITIONS = f"""
SELECT account_id, symbol, asset_class, count(*) AS trades, sum(direction * quantity)::DECIMAL(28,6) AS net_quantity,
       sum(direction * amount)::DECIMAL(20,2) AS net_invested,
       round(net_quantity * price, 2)::DECIMAL(28,2) AS market_value,
       (market_value - net_invested)::DECIMAL(28,2) AS gain
FROM (SELECT *, if(side = 'BUY', 1, -1) AS direction FROM ({_VALUED_TRADES}))
GROUP BY account_id, symbol, asset_class, price
"""


def _prorated_amount(trade_alias: str) -> str:
    numerator = (
        f"{trade_alias}.amount::DECIMAL(20,2) * (shared * 1000000)::DECIMAL(18,0)"
    )
    return f"{rounded(numerator, f'{trade_alias}.quantity::DECIMAL(30,6) * 1000000', 2)}::DECIMAL(12,2)"


REALIZED_GAINS = f"""
WITH laid AS MATERIALIZED (
    SELECT *, sum(quantity) OVER in_turn AS upto FROM ({_VALUED_TRADES})
    WINDOW in_turn AS (PARTITION BY account_id, symbol, side ORDER BY trade_time NULLS FIRST, trade_id)
), matched AS (
    SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
           least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS shared
    FROM laid b JOIN laid s USING (account_id, symbol) WHERE b.side = 'BUY' AND s.side = 'SELL' AND shared > 0
), rests AS (
    SELECT if(side = 'BUY', trade_id, NULL), if(side = 'SELL', trade_id, NULL),
           quantity - (SELECT coalesce(sum(shared), 0) FROM matched WHERE trade_id IN (buy_trade_id, sell_trade_id))
    FROM laid
)
SELECT coalesce(b.account_id, s.account_id) AS account_id, coalesce(b.symbol, s.symbol) AS symbol, buy_trade_id,
       sell_trade_id, shared::DECIMAL(18,6) AS quantity, {_prorated_amount("b")} AS cost, {_prorated_amount("s")} AS proceeds,
       (proceeds - cost)::DECIMAL(20,2) AS gain, (s.trade_time::DATE - b.trade_time::DATE)::INT AS holding_days
FROM (FROM matched UNION ALL FROM rests)
LEFT JOIN laid b ON b.trade_id = buy_trade_id LEFT JOIN laid s ON s.trade_id = sell_trade_id
WHERE shared > 0
"""

_SYMBOL_LIST_AGG = "string_agg(symbol, ', ' ORDER BY list_order, symbol)"
_VOLATILE_SYMBOLS = (
    f"SELECT {_SYMBOL_LIST_AGG} FROM ({LATEST_PRICES}) WHERE abs(change_pct) > 1.5"
)


def _with_notes(source_sql: str) -> str:
    """Build a query that adds the `kind`, `symbol` and `note` columns to rows that have no market note yet."""
    return f"""
WITH merchants AS (
    SELECT DISTINCT ON (merchant_name) merchant_name, asset_class, symbol,
           if(asset_class = 'STOCK',
              format('{{}} live: {{}} ({{}}{{}}% today)', symbol, {dollars("price")}, if(change_pct > 0, '↑', '↓'),
                     round(abs(change_pct), 2)::VARCHAR),
              format('{{}} live spot: {{}} USD', symbol, {dollars("price", True)})) AS price_note
    FROM ({LATEST_PRICES}) ORDER BY asset_class DESC, list_order, symbol
)
SELECT *, coalesce(asset_class, 'VOLATILITY') AS kind,
       coalesce(price_note, if(txn_type = 'DEBIT' AND amount > 500 AND txn_date::DATE = ({AS_OF})::DATE,
                format('High market volatility day — {{}} moved >1.5%', ({_VOLATILE_SYMBOLS})), NULL)) AS note
FROM ({source_sql}) LEFT JOIN merchants USING (merchant_name)
"""


_FROM_ENRICHED_TRANSACTIONS = f"FROM ({_with_notes('FROM ledger_transactions WHERE market_notes IS NULL')}) WHERE note IS NOT NULL"

ENRICH_STOCK = f"SELECT transaction_id, symbol, note AS market_notes {_FROM_ENRICHED_TRANSACTIONS} AND kind = 'STOCK'"
ENRICH_CRYPTO = f"SELECT transaction_id, symbol, note AS market_notes {_FROM_ENRICHED_TRANSACTIONS} AND kind = 'CRYPTO'"
ENRICH_VOLATILITY = f"SELECT transaction_id, amount, note AS market_notes {_FROM_ENRICHED_TRANSACTIONS} AND kind = 'VOLATILITY'"

_INGEST_COLUMNS = (
    "account_id, txn_date, amount, txn_type, merchant_name, note AS market_notes"
)

MARKET_INGEST = stacked(
    f"SELECT 'TRADE' AS origin, trade_id AS source_id, {_INGEST_COLUMNS} FROM ({_with_notes(TRADE_POSTINGS)})",
    f"SELECT 'LEDGER' AS origin, transaction_id AS source_id, {_INGEST_COLUMNS} {_FROM_ENRICHED_TRANSACTIONS}",
)


def _posting_stage(
    step: int, stage_name: str, asset_class: str, postings_query: str
) -> str:
    priced_symbols_sql = (
        f"SELECT {_SYMBOL_LIST_AGG} FROM prices WHERE asset_class = '{asset_class}'"
    )
    return f"SELECT {step}, '{stage_name}', count(*), 0, 'Priced: ' || coalesce(({priced_symbols_sql}), 'none') FROM ({postings_query})"


LOG_RUN = f"""
WITH prices AS ({LATEST_PRICES}), stages(step, stage, added, enriched, remark) AS (
    {_posting_stage(1, "Stocks", "STOCK", POST_STOCK_TRADES)}
    UNION ALL {_posting_stage(2, "Crypto", "CRYPTO", POST_CRYPTO_TRADES)}
    UNION ALL SELECT 3, 'Enrichment', 0, count(market_notes), 'Volatile: ' || coalesce(({_VOLATILE_SYMBOLS}), 'none')
              FROM ({MARKET_INGEST}) HAVING EXISTS (FROM prices)
)
FROM api_run_log UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM api_run_log) + step, {AS_OF}, stage, added, enriched, remark FROM stages
"""

RECENT_RUNS = """
SELECT (row_number() OVER (ORDER BY -log_id))::INT AS place, * EXCLUDE (notes) FROM api_run_log QUALIFY place <= 5
"""

_USABLE_RESPONSE_IDS = stacked(
    *(
        f"SELECT response_id FROM ({feed_sql})"
        for feed_sql in (
            STOCK_QUOTES,
            INTRADAY_BARS,
            COMPANY_OVERVIEW,
            CRYPTO_SPOT,
            CRYPTO_HISTORY,
        )
    )
)

FEED_HEALTH = f"""
SELECT feed, symbol, count(*) AS responses, count(*) FILTER (NOT is_usable) AS unusable,
       max(fetched_at) AS last_fetched_at, max(fetched_at) FILTER (is_usable) AS last_usable_at
FROM (SELECT DISTINCT *, response_id IN ({_USABLE_RESPONSE_IDS}) AS is_usable FROM market_responses)
WHERE feed IN ('quote', 'intraday', 'overview', 'spot', 'history') GROUP BY ALL
"""
