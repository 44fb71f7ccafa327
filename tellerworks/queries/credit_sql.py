"""DuckDB reference SQL for the credit scoring queries."""

from tellerworks.queries.sql_terms import (
    AS_OF,
    DONE,
    MONEY_IN,
    MONEY_OUT,
    over,
    rounded,
    stacked,
)

PAYMENT_HISTORY = """
WITH graded AS (
    SELECT *,
           coalesce(MAP {'OVERDUE': 25, 'PARTIAL': 10}[status], 0)
           + if(days_late >= 1, 5, 0) + if(days_late >= 30, 10, 0) + if(days_late >= 60, 15, 0) AS points_lost
    FROM loan_payments
)
SELECT customer_id,
       count(payment_id) AS total_payments,
       count(*) FILTER (status = 'PAID') AS on_time_payments,
       count(*) FILTER (status = 'OVERDUE') AS missed_payments,
       count(*) FILTER (status = 'PARTIAL') AS partial_payments,
       count(*) FILTER (days_late > 0) AS late_payments,
       max(days_late) AS max_days_late,
       (100 - least(coalesce(sum(points_lost), 0), 100))::INT AS payment_score
FROM accounts LEFT JOIN graded USING (account_id)
GROUP BY ALL
"""

CREDIT_UTILIZATION = f"""
WITH cards AS (
    SELECT customer_id,
           sum(if(account_type = 'CREDIT', abs(balance), 0)) AS used,
           sum(if(account_type = 'CREDIT', credit_limit, 0)) AS cap
    FROM accounts JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, used::DECIMAL(20,2) AS total_credit_used, cap::DECIMAL(20,2) AS total_credit_limit,
       if(cap = 0, 0, {rounded("100 * used", "cap", 2)}) AS utilization_pct,
       if(cap = 0, 80, coalesce((
           SELECT max(score) FROM (VALUES (10, 100), (30, 85), (50, 65), (70, 45)) AS bands(bound, score)
           WHERE 100 * used * sign(cap) <= bound * abs(cap)), 20)) AS utilization_score
FROM cards
"""


def _account_age_sql(as_of: str) -> str:
    return f"""
WITH held AS (
    SELECT customer_id, min(opened_date) AS oldest_account, max(opened_date) AS newest_account,
           count(*) AS total_accounts, date_diff('second', oldest_account::TIMESTAMP, {as_of}) AS seconds
    FROM accounts GROUP BY customer_id
)
SELECT customer_id, oldest_account, newest_account,
       {rounded("seconds", "86400 * 365.25", 1)}::DECIMAL(6,1) AS years_oldest, total_accounts,
       coalesce((SELECT max(score) FROM (VALUES (7, 100), (5, 85), (3, 70), (1, 50)) AS bands(bound, score)
                 WHERE seconds >= bound * 86400 * 365.25), 25) AS age_score
FROM held
"""


CREDIT_MIX = """
SELECT customer_id, count(*)::INT AS account_types_count,
       string_agg(account_type, ',' ORDER BY account_type) AS account_types,
       (20 + 20 * least(count(*), 4))::INT AS mix_score
FROM (SELECT DISTINCT customer_id, account_type FROM accounts)
GROUP BY ALL
"""


def _recent_activity_sql(as_of: str) -> str:
    return f"""
WITH flows AS (
    SELECT customer_id, count(transaction_id) AS n, {MONEY_OUT} AS paid, {MONEY_IN} AS received
    FROM accounts LEFT JOIN (FROM {DONE} WHERE txn_date::DATE >= ({as_of})::DATE - 90) USING (account_id)
    GROUP BY ALL
)
SELECT customer_id, n AS txns_last_90_days,
       paid::DECIMAL(20,2) AS total_debits_90d, received::DECIMAL(20,2) AS total_credits_90d,
       if(n = 0, 50, coalesce((
           SELECT max(score) FROM (VALUES (0.6, 100), (0.8, 85), (1.0, 65)) AS bands(bound, score)
           WHERE received <> 0 AND paid * sign(received) <= bound * abs(received)), 40)) AS activity_score
FROM flows
"""


def _credit_scores_sql(as_of: str) -> str:
    return f"""
WITH holders AS (
    SELECT customer_id, [payment_score, utilization_score, age_score, mix_score, activity_score] AS earned
    FROM ({PAYMENT_HISTORY}) JOIN ({CREDIT_UTILIZATION}) USING (customer_id)
    JOIN ({_account_age_sql(as_of)}) USING (customer_id) JOIN ({CREDIT_MIX}) USING (customer_id)
    JOIN ({_recent_activity_sql(as_of)}) USING (customer_id)
), everyone AS (
    SELECT *, coalesce(earned, [80, 80, 50, 60, 60]) AS f,
           35 * f[1] + 30 * f[2] + 15 * f[3] + 10 * f[4] + 10 * f[5] AS hundredths,
           300 + (55 * hundredths + 500) // 1000 AS score
    FROM customers LEFT JOIN holders USING (customer_id)
)
SELECT customer_id, full_name, email,
       f[1] AS payment_score, f[2] AS utilization_score, f[3] AS age_score, f[4] AS mix_score, f[5] AS activity_score,
       (hundredths * 0.01)::DECIMAL(5,2) AS composite_score, score AS credit_score,
       ['POOR', 'FAIR', 'GOOD', 'EXCELLENT'][1 + (score >= 580)::INT + (score >= 670)::INT + (score >= 750)::INT]
           AS credit_grade
FROM everyone
"""


def _scores_as_of_sql(day: str) -> str:
    as_of = f"TIMESTAMP '{day}'"
    return over(
        f"SELECT *, DATE '{day}' AS score_date FROM ({_credit_scores_sql(as_of)})",
        accounts=f"FROM accounts WHERE opened_date IS NULL OR opened_date < DATE '{day}'",
        loan_payments=f"FROM loan_payments WHERE due_date < DATE '{day}'",
        ledger_transactions=f"FROM ledger_transactions WHERE txn_date < DATE '{day}'",
    )


ACCOUNT_AGE = _account_age_sql(AS_OF)
RECENT_ACTIVITY = _recent_activity_sql(AS_OF)
CREDIT_SCORES = _credit_scores_sql(AS_OF)

_SCORE_DATES = [
    f"{2025 + month // 12}-{month % 12 + 1:02d}-01" for month in range(7, 19)
]

CREDIT_SCORE_BACKFILL = f"""
SELECT customer_id, score_date, credit_score, credit_grade,
       credit_score - lag(credit_score) OVER (PARTITION BY customer_id ORDER BY score_date) AS score_change
FROM ({stacked(*map(_scores_as_of_sql, _SCORE_DATES))})
"""

GRADE_MIGRATION = f"""
WITH history AS MATERIALIZED ({CREDIT_SCORE_BACKFILL}), moves AS (
    SELECT later.score_date, earlier.credit_grade AS from_grade, later.credit_grade AS to_grade, count(*) AS customers
    FROM history earlier JOIN history later USING (customer_id)
    WHERE later.score_date = earlier.score_date + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT *, {rounded("100 * customers", "sum(customers) OVER starters", 1)}::DECIMAL(4,1) AS pct_of_from_grade
FROM moves WINDOW starters AS (PARTITION BY score_date, from_grade)
"""

CREDIT_SCORE_BACKTEST = f"""
WITH borrowers AS MATERIALIZED (
    SELECT score_date, customer_id, credit_score, credit_grade,
           bool_or(status <> 'PAID' OR coalesce(days_late, 0) > 0) AS is_bad
    FROM ({CREDIT_SCORE_BACKFILL}) JOIN accounts USING (customer_id) JOIN loan_payments USING (account_id)
    WHERE score_date <= '2026-04-01' AND due_date BETWEEN score_date AND score_date + 89 AND status <> 'PENDING'
    GROUP BY ALL
), contests AS (
    SELECT score_date, avg((sign(good.credit_score - bad.credit_score) + 1) / 2) AS score_auc
    FROM borrowers good JOIN borrowers bad USING (score_date) WHERE bad.is_bad AND NOT good.is_bad GROUP BY ALL
)
SELECT score_date, credit_grade, count(*) AS borrowers, count(*) FILTER (is_bad) AS bad_borrowers,
       bad_borrowers / count(*) AS bad_rate, any_value(score_auc) AS score_auc
FROM borrowers LEFT JOIN contests USING (score_date) GROUP BY score_date, credit_grade
"""

ARREARS_AGING = f"""
SELECT account_id, count(*) AS instalments, sum(amount_due - coalesce(amount_paid, 0))::DECIMAL(20,2) AS arrears,
       max(({AS_OF})::DATE - due_date)::INT AS days_past_due,
       ['1-29', '30-59', '60-89', '90+'][1 + least(days_past_due // 30, 3)] AS bucket
FROM loan_payments
WHERE due_date < ({AS_OF})::DATE AND coalesce(status, '') <> 'PAID' AND amount_due > coalesce(amount_paid, 0)
GROUP BY account_id
"""
