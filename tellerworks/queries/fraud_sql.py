"""DuckDB SQL for the fraud and risk queries."""

from tellerworks.queries import credit_sql, ledger_sql, market_sql, reports_sql
from tellerworks.queries.sql_terms import (
    DONE,
    MONEY_IN,
    MONEY_OUT,
    MONTH,
    dollars,
    over,
    rounded,
    stacked,
)


def _flags_sql(
    source_sql: str,
    flag_type: str,
    severity: str,
    description: str,
    extra_columns: str = "",
) -> str:
    return (
        f"SELECT transaction_id, account_id, customer_id, '{flag_type}' AS flag_type, '{severity}' AS severity,"
        f" {description} AS description{extra_columns} FROM ({source_sql}) JOIN accounts USING (account_id)"
    )


def _large_debit_sql(baseline_filter: str, wording: str) -> str:
    source_sql = f"""
        SELECT *, sum(amount) OVER own AS amounts, count(*) OVER own AS n FROM {DONE} WHERE {baseline_filter}
        WINDOW own AS (PARTITION BY account_id) QUALIFY txn_type = 'DEBIT' AND amount * n > 3 * amounts"""
    description = f"format('{wording}', {dollars('amount')}, {dollars(rounded('amounts', 'n', 2))})"
    return _flags_sql(source_sql, "LARGE_TRANSACTION", "HIGH", description)


FRAUD_LARGE = _large_debit_sql(
    "txn_type = 'DEBIT'", "Debit of {} exceeds 3x account avg ({})"
)
FRAUD_LARGE_ALL_TYPES = _large_debit_sql(
    "true", "Transaction of {} is more than 3x the account average of {}"
)

FRAUD_VELOCITY = _flags_sql(
    """FROM ledger_transactions WHERE txn_date IS NOT NULL
       QUALIFY count(*) FILTER (status = 'COMPLETED') OVER (PARTITION BY account_id ORDER BY txn_date
           RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND INTERVAL 600 SECONDS FOLLOWING EXCLUDE CURRENT ROW) > 1""",
    "VELOCITY_FRAUD",
    "CRITICAL",
    "'Multiple rapid transactions detected within 10 minutes'",
)

FRAUD_FOREIGN = _flags_sql(
    f"""FROM {DONE} WHERE merchant_country <> 'US'
        QUALIFY txn_date IS NULL
             OR rank() OVER (PARTITION BY account_id, merchant_country ORDER BY txn_date NULLS LAST) = 1""",
    "FOREIGN_TRANSACTION",
    "MEDIUM",
    "format('Transaction from unusual country: {}', merchant_country)",
)

ACCOUNT_MONTHS = f"""
SELECT account_id, {MONTH} AS month, count(*) AS txn_count,
       {MONEY_IN}::DECIMAL(20,2) AS credits, {MONEY_OUT}::DECIMAL(20,2) AS debits
FROM {DONE} GROUP BY ALL
"""

FRAUD_DRAIN = _flags_sql(
    f"SELECT *, NULL::BIGINT AS transaction_id FROM ({ACCOUNT_MONTHS}) WHERE credits > 0 AND 2 * debits > 3 * credits",
    "SPENDING_EXCEEDS_INCOME",
    "HIGH",
    "format('Month {}: Debits (${}) exceeded credits (${}) by {}%', month, debits::VARCHAR, credits::VARCHAR, "
    + rounded("100 * (debits - credits)", "credits", 1)
    + "::VARCHAR)",
    ", month AS flag_month",
)

FRAUD_DORMANT = _flags_sql(
    f"""SELECT *, epoch_us(txn_date) - max(epoch_us(txn_date)) OVER strictly_earlier AS gap
        FROM {DONE} WHERE txn_date IS NOT NULL
        WINDOW strictly_earlier AS (PARTITION BY account_id ORDER BY txn_date
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
        QUALIFY gap > 60 * 86400000000""",
    "DORMANT_ACCOUNT_ACTIVITY",
    "MEDIUM",
    "format('Transaction after {} days of inactivity', (gap + 43200000000) // 86400000000)",
)

RULE_HITS = stacked(
    FRAUD_LARGE, FRAUD_VELOCITY, FRAUD_FOREIGN, FRAUD_DRAIN, FRAUD_DORMANT
)


def _fraud_summary_sql(flags_query: str) -> str:
    return f"""
SELECT customer_id, full_name, count(flag_type) AS total_flags,
       count(*) FILTER (severity = 'CRITICAL') AS critical_flags, count(*) FILTER (severity = 'HIGH') AS high_flags,
       count(*) FILTER (severity = 'MEDIUM') AS medium_flags, count(*) FILTER (severity = 'LOW') AS low_flags,
       string_agg(DISTINCT flag_type, ',' ORDER BY flag_type) AS flag_types,
       if(total_flags = 0, 'CLEAN',
          if(critical_flags = 0, ['LOW RISK', 'MEDIUM RISK', 'HIGH RISK'][1 + least(high_flags, 2)], 'CRITICAL RISK')
       ) AS risk_level
FROM customers LEFT JOIN ({flags_query}) USING (customer_id)
GROUP BY customer_id, full_name
"""


def _loan_decisions_sql(flags_query: str) -> str:
    return f"""
SELECT customer_id, full_name, credit_score, credit_grade, composite_score, risk_level AS fraud_risk_level,
       total_flags AS fraud_flags, critical_flags AS critical_fraud_flags,
       if(total_flags = 0, 'None', flag_types) AS fraud_flag_types,
       CASE risk_level
           WHEN 'CRITICAL RISK' THEN 'DECLINE — FREEZE ACCOUNT'
           WHEN 'HIGH RISK' THEN if(credit_grade = 'POOR', 'DECLINE — HIGH RISK', 'MANUAL REVIEW REQUIRED')
           ELSE CASE credit_grade WHEN 'POOR' THEN 'DECLINE — POOR CREDIT' WHEN 'FAIR' THEN 'CONDITIONAL APPROVAL'
                                  ELSE 'APPROVED' END
       END AS loan_decision
FROM ({credit_sql.CREDIT_SCORES}) JOIN ({_fraud_summary_sql(flags_query)}) USING (customer_id, full_name)
"""


FRAUD_SUMMARY = _fraud_summary_sql(RULE_HITS)
RISK_DASHBOARD = _loan_decisions_sql(RULE_HITS)

VERDICTS = """
SELECT DISTINCT ON (transaction_id) transaction_id, account_id AS reviewed_account, is_confirmed_fraud AS verdict
FROM fraud_reviews JOIN ledger_transactions USING (transaction_id)
WHERE is_confirmed_fraud IS NOT NULL ORDER BY review_id DESC
"""

FRAUD_RULE_PRECISION = f"""
SELECT flag_type, count(*) AS flags, count(verdict) AS reviewed, count(*) FILTER (verdict) AS confirmed,
       confirmed / nullif(reviewed, 0) AS rule_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM ({VERDICTS}) WHERE verdict) AS rule_recall
FROM ({RULE_HITS}) LEFT JOIN ({VERDICTS}) USING (transaction_id)
GROUP BY flag_type
"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH judged AS MATERIALIZED (
    SELECT *, epoch_us(txn_date) AS micros, status = 'COMPLETED' AS is_done, is_done AND txn_type = 'DEBIT' AS is_paid
    FROM ledger_transactions SEMI JOIN accounts USING (account_id) LEFT JOIN ({VERDICTS}) USING (transaction_id)
), settings(flag_type, threshold, min_others) AS (
    SELECT 'LARGE_TRANSACTION', unnest([1.5, 2, 3, 4, 5, 7, 10]), NULL::INT
    UNION ALL SELECT 'SPENDING_EXCEEDS_INCOME', unnest([1, 1.25, 1.5, 2, 3, 5]), NULL
    UNION ALL SELECT 'DORMANT_ACCOUNT_ACTIVITY', unnest([15, 30, 60, 90, 120, 180]), NULL
    UNION ALL SELECT 'VELOCITY_FRAUD', unnest([60, 120, 300, 600, 1800, 3600]), n FROM unnest([1, 2, 3, 5]) AS t(n)
    UNION ALL SELECT 'FOREIGN_TRANSACTION', NULL, NULL
), neighbours AS (
    SELECT own.verdict, threshold, count(*) AS n
    FROM judged own JOIN judged other USING (account_id), (SELECT threshold FROM settings WHERE min_others = 1)
    WHERE other.is_done AND own.transaction_id <> other.transaction_id
      AND abs(own.micros - other.micros) <= threshold::BIGINT * 1000000
    GROUP BY own.transaction_id, own.verdict, threshold
), facts AS (
    SELECT *, sum(amount) FILTER (is_paid) OVER own AS paid, count(*) FILTER (is_paid) OVER own AS debits,
           micros - max(micros) FILTER (is_done) OVER strictly_earlier AS gap
    FROM judged
    WINDOW own AS (PARTITION BY account_id),
           strictly_earlier AS (PARTITION BY account_id ORDER BY micros RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), months AS (
    SELECT {MONEY_IN} AS money_in, {MONEY_OUT} AS money_out, list(verdict) FILTER (is_paid) AS covered
    FROM judged GROUP BY account_id, {MONTH}
), hits AS (
    SELECT settings, [verdict] AS covered FROM settings, facts
    WHERE flag_type = 'LARGE_TRANSACTION' AND is_paid AND amount * debits > threshold * paid
       OR flag_type = 'DORMANT_ACCOUNT_ACTIVITY' AND is_done AND gap > threshold::BIGINT * 86400000000
    UNION ALL SELECT settings, [verdict] FROM settings JOIN neighbours USING (threshold) WHERE n >= min_others
    UNION ALL SELECT settings, covered FROM settings, months
    WHERE flag_type = 'SPENDING_EXCEEDS_INCOME' AND money_in > 0 AND money_out > threshold * money_in
    UNION ALL SELECT settings, [verdict]
    FROM settings JOIN ({FRAUD_FOREIGN}) USING (flag_type) JOIN judged USING (transaction_id)
)
SELECT flag_type, threshold::DECIMAL(6,2) AS threshold, min_others, count(hits.settings) AS flags,
       coalesce(sum(list_count(covered)), 0)::BIGINT AS reviewed,
       coalesce(sum(len([1 FOR verdict IN covered IF verdict])), 0)::BIGINT AS confirmed,
       confirmed / nullif(reviewed, 0) AS rule_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM ({VERDICTS}) WHERE verdict) AS rule_recall
FROM settings tried LEFT JOIN hits ON hits.settings::VARCHAR = tried::VARCHAR
GROUP BY flag_type, threshold, min_others
"""

_TRANSFERS = f"""
SELECT paid.account_id AS payer, received.account_id AS payee, paid.amount
FROM ({reports_sql.DOUBLE_ENTRY_RECONCILIATION})
JOIN {DONE} paid USING (reference_id) JOIN {DONE} received USING (reference_id)
WHERE finding = 'BALANCED' AND paid.txn_type = 'DEBIT' AND received.txn_type = 'CREDIT' AND payer <> payee
"""

TRANSFER_RINGS = f"""
WITH RECURSIVE transfers AS ({_TRANSFERS}),
links AS (SELECT payer AS here, payee AS there FROM transfers UNION SELECT payee, payer FROM transfers),
labels(account_id, ring_id) USING KEY (account_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.ring_id)
    FROM labels changed JOIN links ON here = changed.account_id JOIN recurring.labels held ON there = held.account_id
    WHERE changed.ring_id < held.ring_id GROUP BY there
), members AS (SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_accounts FROM labels)
FROM members JOIN (
    SELECT ring_id, sum(amount)::DECIMAL(20,2) AS ring_amount
    FROM transfers JOIN members ON account_id = payer GROUP BY ALL
) USING (ring_id)
"""

FRAUD_EXPOSURE_HOPS = f"""
WITH RECURSIVE transfers AS ({_TRANSFERS}),
reach(account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT DISTINCT reviewed_account, 0, reviewed_account FROM ({VERDICTS}) WHERE verdict
    UNION ALL
    SELECT payee, min(hops) + 1, min(source_account_id) FROM reach JOIN transfers ON payer = account_id
    WHERE payee NOT IN (SELECT account_id FROM recurring.reach) GROUP BY payee
)
FROM reach
"""

CUSTOMER_PROFILE = f"""
SELECT customer_id, decided.full_name, credit_score, fraud_risk_level, loan_decision, segment, recommended_action,
       savings_rate_pct, (owned - owed)::DECIMAL(20,2) AS net_worth, pct_problematic, total_unpaid,
       (SELECT count(*) FROM ({reports_sql.OVERSPEND_MONTHS}) o WHERE o.customer_id = decided.customer_id)
           AS overspend_months
FROM ({RISK_DASHBOARD}) decided
LEFT JOIN ({reports_sql.CUSTOMER_SEGMENTS_TRUE_TOTALS}) USING (customer_id)
LEFT JOIN ({reports_sql.BALANCE_SHEETS}) USING (customer_id)
LEFT JOIN ({reports_sql.LOAN_DELINQUENCY}) USING (customer_id)
"""

_TRANSACTIONS_WITH_TRADES = stacked(
    "FROM ledger_transactions",
    f"SELECT -trade_id AS transaction_id, * EXCLUDE (trade_id, category_name) FROM ({market_sql.TRADE_POSTINGS})",
)

FULL_REFRESH = f"""
SELECT customer_id, was.credit_score AS score_before, now.credit_score AS score_after,
       was.fraud_risk_level AS risk_before, now.fraud_risk_level AS risk_after,
       was.loan_decision AS decision_before, now.loan_decision AS decision_after,
       coalesce(decision_before <> decision_after, true) AS changed
FROM ({over(over(RISK_DASHBOARD, ledger_transactions=_TRANSACTIONS_WITH_TRADES), **ledger_sql.LOADED_TABLES)}) now
LEFT JOIN ({RISK_DASHBOARD}) was USING (customer_id)
"""

_RESCORED = f"""
SELECT customer_id,
       (SELECT count(*) FROM ledger_transactions JOIN accounts USING (account_id)
        WHERE accounts.customer_id = now.customer_id) AS transactions,
       stale.fraud_flags AS stale_flags, stale.loan_decision AS stale_decision,
       now.credit_score, now.fraud_flags, now.fraud_risk_level, now.loan_decision
FROM ({RISK_DASHBOARD}) now JOIN ({_loan_decisions_sql("FROM first_flags")}) stale USING (customer_id)
"""

RISK_RESCORE = over(
    over(_RESCORED, **ledger_sql.LOADED_TABLES),
    first_flags=RULE_HITS,
    ledger_transactions=_TRANSACTIONS_WITH_TRADES,
    categories=over(
        ledger_sql.ENSURE_CATEGORIES, ledger_inbox="FROM ledger_inbox LIMIT 0"
    ),
)
