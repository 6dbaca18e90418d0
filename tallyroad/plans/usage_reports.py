"""Audits, statements and estimates of employee discount usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.jobs.usage import estimate_active_employees, load_validated
from tallyroad.operators.orders.ledger import Orders, build_ledger_entries
from tallyroad.operators.usage import audit, limits, reports, sketches
from tallyroad.plans.ledger import LEDGER_ENTRIES_SQL
from tallyroad.plans.rollup import DATED_USAGE_SQL, POLICY_JOIN_PATHS, USAGE_AMOUNTS_SQL
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store


def usage_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated load and summarize accepted and quarantined rows by load month."""
    return load_validated(
        Inputs(spark, data_dir, verify=True).usage_history, Store.temporary(spark)
    )


USAGE_VALIDATED_LOAD_SQL = f"""
WITH examined AS (
    SELECT *, CASE WHEN coalesce(trim(employee_cd, ' '), '') = '' THEN 'no_employee'
                   WHEN coalesce(trim(channel, ' '), '') = '' THEN 'no_channel'
                   WHEN used_at IS NULL THEN 'no_time'
                   WHEN amount IS NULL THEN 'no_amount'
                   WHEN used_at > loaded_at THEN 'future' END AS defect
    FROM ({USAGE_AMOUNTS_SQL})),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY defect, employee_cd, channel, used_at, member_price, qty ORDER BY loaded_at) AS sending
    FROM examined)
SELECT strftime(loaded_at, '%Y-%m') AS load_month, coalesce(defect, if(sending = 1, 'accepted', 'repeat')) AS status,
       count(*) AS row_count, sum(amount) AS amount
FROM numbered
GROUP BY ALL
"""


def unattributed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage not attributed to any discount group, with the missing configuration that causes it."""
    tables = Inputs(spark, data_dir)
    return audit.unattributed_usage(
        tables.usage_history, tables.employee, tables.discount_setup
    )


UNATTRIBUTED_USAGE_SQL = f"""
WITH dropped AS (
    SELECT u.*,
           CASE WHEN e.employee_cd IS NULL THEN 'unknown_employee'
                WHEN NOT EXISTS (
                    SELECT 1 FROM discount_setup s WHERE kind = 'legal_policy' AND s.legal_cd = e.legal_cd)
                THEN 'no_policy'
                WHEN NOT EXISTS (
                    SELECT 1 FROM discount_setup s
                    WHERE kind = 'channel_brand_map' AND direction = 'N' AND s.channel = u.channel)
                THEN 'unmapped_channel'
                ELSE 'not_covered' END AS reason
    FROM (SELECT * FROM ({DATED_USAGE_SQL}) ANTI JOIN ({POLICY_JOIN_PATHS}) USING (employee_cd, channel)) u
    LEFT JOIN employee e ON e.employee_cd = u.employee_cd)
SELECT use_month, channel, reason, count(*) AS row_count, count(DISTINCT employee_cd) AS employees,
       sum(amount) AS amount
FROM dropped
GROUP BY ALL
"""


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source usage with attributed amounts by legal entity and month."""
    tables = Inputs(spark, data_dir)
    return audit.reconcile(tables.usage_history, tables.employee, tables.discount_setup)


ROLLUP_RECONCILIATION_SQL = f"""
WITH weighted AS (
    SELECT legal_cd, use_month, coalesce(amount, 0) AS worth, coalesce(chains, 0) AS factor
    FROM ({DATED_USAGE_SQL})
    LEFT JOIN employee USING (employee_cd)
    LEFT JOIN (SELECT employee_cd, channel, count(*) AS chains FROM ({POLICY_JOIN_PATHS}) GROUP BY ALL)
        USING (employee_cd, channel))
SELECT legal_cd, use_month, sum(worth) AS source_amount, sum(if(factor = 0, worth, 0)) AS dropped_amount,
       sum(worth * greatest(factor - 1, 0)) AS extra_amount, sum(worth * factor) AS attributed_amount
FROM weighted
GROUP BY ALL
"""


def missed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases that regular rollups miss because they arrive late or fall exactly on a month boundary."""
    return audit.missed_usage(Inputs(spark, data_dir).usage_history)


MISSED_USAGE_SQL = f"""
SELECT employee_cd, use_month,
       CASE WHEN date_diff('month', used_at, loaded_at) >= 2 THEN 'late'
            WHEN used_at = date_trunc('month', used_at) THEN 'midnight' END AS reason,
       count(*) AS row_count, sum(amount) AS amount, max(loaded_at) AS last_loaded_at
FROM ({USAGE_AMOUNTS_SQL})
WHERE reason IS NOT NULL
GROUP BY ALL
"""


def usage_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival lag distribution per channel to help size the rollup's lookback window."""
    return audit.compute_arrival_lag(Inputs(spark, data_dir).usage_history)


USAGE_ARRIVAL_LAG_SQL = f"""
SELECT *, sum(row_count) OVER (PARTITION BY channel ORDER BY months_late)
          / sum(row_count) OVER (PARTITION BY channel) AS covered_share
FROM (
    SELECT channel, greatest(date_diff('month', used_at, loaded_at), 0)::INT AS months_late,
           count(*) AS row_count, sum(amount) AS amount
    FROM ({DATED_USAGE_SQL})
    GROUP BY ALL)
"""


def combined_employee_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each employee's monthly discount across the usage history and the order ledger."""
    tables = Inputs(spark, data_dir)
    return reports.compute_combined_discount(
        tables.usage_history,
        build_ledger_entries(Orders.of(tables), tables.discount_setup),
    )


COMBINED_EMPLOYEE_DISCOUNT_SQL = f"""
WITH history AS (
    SELECT employee_cd, use_month, coalesce(sum(amount), 0) AS amount
    FROM ({DATED_USAGE_SQL}) WHERE trim(employee_cd, ' ') <> '' GROUP BY ALL),
ledger AS (
    SELECT employee_cd, strftime(used_at, '%Y-%m') AS use_month,
           coalesce(sum(member_price::DECIMAL(38, 4) * qty), 0) AS amount
    FROM ({LEDGER_ENTRIES_SQL}) WHERE used_at IS NOT NULL GROUP BY ALL)
SELECT employee_cd, use_month, coalesce(h.amount, 0) AS history_amount, coalesce(l.amount, 0) AS ledger_amount,
       history_amount + ledger_amount AS total_amount,
       CASE WHEN l.amount IS NULL THEN 'history' WHEN h.amount IS NULL THEN 'ledger' ELSE 'both' END AS seen_in
FROM history h FULL JOIN ledger l USING (employee_cd, use_month)
"""


def monthly_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which an employee's running discount total exceeded 50,000 won."""
    return limits.find_limit_breaches(Inputs(spark, data_dir).usage_history)


MONTHLY_LIMIT_BREACHES_SQL = f"""
SELECT employee_cd, use_month, min(used_at) FILTER (balance > 50000) AS breached_at,
       arg_min(balance, used_at) FILTER (balance > 50000) AS amount_at_breach,
       max(balance) AS peak_amount, arg_max(balance, used_at) AS final_amount
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY employee_cd, use_month ORDER BY used_at) AS balance
    FROM ({DATED_USAGE_SQL}) WHERE employee_cd IS NOT NULL AND amount IS NOT NULL)
GROUP BY ALL
HAVING peak_amount > 50000
"""


def employee_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly usage per employee, with month-over-month change and year-to-date total."""
    return reports.compute_usage_trend(Inputs(spark, data_dir).usage_history)


EMPLOYEE_USAGE_TREND_SQL = f"""
WITH active AS (
    SELECT employee_cd, date_trunc('month', used_at) AS first_day, sum(amount) AS used
    FROM ({DATED_USAGE_SQL}) WHERE employee_cd IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT employee_cd, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active GROUP BY employee_cd)
SELECT *, amount - lag(amount) OVER (PARTITION BY employee_cd ORDER BY month_start) AS change,
       sum(amount) OVER (PARTITION BY employee_cd, year(month_start) ORDER BY month_start) AS year_to_date
FROM (
    SELECT employee_cd, first_day::DATE AS month_start, coalesce(used, 0) AS amount
    FROM calendar LEFT JOIN active USING (employee_cd, first_day))
"""


def usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount usage by legal entity, channel and month, with all cube subtotals."""
    tables = Inputs(spark, data_dir)
    return reports.compute_subtotals(tables.usage_history, tables.employee)


USAGE_SUBTOTALS_SQL = f"""
SELECT grouping(legal_cd, channel, use_month)::INT AS level, legal_cd, channel, use_month,
       count(*) AS row_count, count(DISTINCT employee_cd) AS employees, sum(amount) AS amount
FROM ({DATED_USAGE_SQL}) LEFT JOIN employee USING (employee_cd)
GROUP BY CUBE (legal_cd, channel, use_month)
HAVING count(*) > 0
"""


def top_discount_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employees by discount amount for each legal entity and month."""
    tables = Inputs(spark, data_dir)
    return reports.get_top_users(tables.usage_history, tables.employee)


TOP_DISCOUNT_USERS_SQL = f"""
SELECT legal_cd, use_month, employee_cd,
       (row_number() OVER (PARTITION BY legal_cd, use_month ORDER BY amount DESC, employee_cd))::INT AS place,
       amount, sum(amount) OVER (PARTITION BY legal_cd, use_month) AS entity_amount
FROM (
    SELECT legal_cd, use_month, employee_cd, sum(amount) AS amount
    FROM ({DATED_USAGE_SQL}) JOIN employee USING (employee_cd)
    WHERE legal_cd IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 10
"""


def usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose discount exceeds their channel's outlier threshold (Q3 + 10 * IQR)."""
    return reports.find_outliers(Inputs(spark, data_dir).usage_history)


USAGE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT * FROM ({USAGE_AMOUNTS_SQL}) WHERE amount > 0),
quartiles AS (
    SELECT channel, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT channel, list(amount ORDER BY amount) AS sorted FROM priced GROUP BY ALL))
SELECT employee_cd, channel, used_at, amount, q3 + 10 * (q3 - q1) AS fence
FROM priced JOIN quartiles USING (channel)
WHERE amount > fence
"""


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct discount users by channel and month, with totals, from stored sketches."""
    return estimate_active_employees(
        Inputs(spark, data_dir).usage_history, Store.temporary(spark)
    )


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the discount per purchase, by channel and month."""
    return sketches.estimate_discount_quantiles(Inputs(spark, data_dir).usage_history)
