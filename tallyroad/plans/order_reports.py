"""Order and ledger audits, and reports on purchases and claims."""

from pyspark.sql import DataFrame, SparkSession

from tallyroad.jobs.ledger import STATEMENT, check_integrity, publish_statement
from tallyroad.operators.orders import audit, bundles, reports
from tallyroad.operators.orders.ledger import Orders, order_ledger
from tallyroad.plans.ledger import (
    ALLOWED_RATES_SQL,
    BRAND_CHANNEL_MAP_SQL,
    EMPLOYEE_DISCOUNTS_SQL,
    EMPLOYEE_ORDERS_SQL,
    LEDGER_ENTRIES_SQL,
    LIVE_LINES_SQL,
    NET_LINES_SQL,
)
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store


def order_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of nine integrity checks on orders, lines, discounts and claims."""
    tables = Inputs(spark, data_dir)
    return check_integrity(Orders.of(tables), tables.employee, Store.temporary(spark))


ORDER_INTEGRITY_REPORT_SQL = f"""
WITH examined(check_name, offends) AS (
    SELECT 'undated_order', used_at IS NULL FROM order_header
    UNION ALL SELECT 'order_without_line', order_id NOT IN (SELECT order_id FROM order_line) FROM order_header
    UNION ALL SELECT 'unknown_employee',
                     trim(employee_cd, ' ') <> '' AND employee_cd NOT IN (SELECT employee_cd FROM employee)
              FROM order_header
    UNION ALL SELECT 'line_without_order', order_id NOT IN (SELECT order_id FROM order_header) FROM order_line
    UNION ALL SELECT 'over_cancelled', cancel_qty > order_qty FROM order_line
    UNION ALL SELECT 'over_claimed', claimed_amount > paid_price FROM ({NET_LINES_SQL})
    UNION ALL SELECT 'discount_without_line', l.line_id IS NULL
              FROM line_discount d LEFT JOIN order_line l ON l.order_id = d.order_id AND l.line_id = d.line_id
    UNION ALL SELECT 'repeated_discount', row_number() OVER (PARTITION BY d) > 1 FROM line_discount d
    UNION ALL SELECT 'claim_without_line', l.line_id IS NULL
              FROM claim_line c LEFT JOIN order_line l ON l.order_id = c.order_id AND l.line_id = c.line_id),
checks AS (SELECT unnest({[name for names in audit.INTEGRITY_CHECKS.values() for name in names]}) AS check_name)
SELECT checks.check_name, count(examined.check_name) AS checked, count(*) FILTER (offends) AS violations
FROM checks LEFT JOIN examined ON examined.check_name = checks.check_name
GROUP BY ALL
"""


def ledger_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee discounts excluded from the ledger, with the exclusion reason."""
    tables = Inputs(spark, data_dir)
    return audit.find_ledger_exclusions(Orders.of(tables), tables.discount_setup)


LEDGER_EXCLUSIONS_SQL = f"""
SELECT * FROM (
    SELECT d.order_id, d.line_id, d.discount_price,
           CASE WHEN l.line_id IS NULL THEN 'no_line'
                WHEN h.order_id IS NULL THEN 'no_order'
                WHEN coalesce(trim(h.employee_cd, ' '), '') = '' THEN 'no_employee'
                WHEN coalesce(l.order_qty - coalesce(l.cancel_qty, 0), 0) <= 0 THEN 'not_live'
                WHEN NOT EXISTS (SELECT 1 FROM ({BRAND_CHANNEL_MAP_SQL}) c WHERE c.brand_id = d.brand_id) THEN 'no_channel'
                WHEN NOT EXISTS (
                    SELECT 1 FROM ({ALLOWED_RATES_SQL}) r WHERE r.brand_id = d.brand_id AND r.group_id = d.group_id)
                THEN 'no_rate' END AS reason
    FROM ({EMPLOYEE_DISCOUNTS_SQL}) d
    LEFT JOIN order_line l ON l.order_id = d.order_id AND l.line_id = d.line_id
    LEFT JOIN order_header h ON h.order_id = d.order_id)
WHERE reason IS NOT NULL
"""


def ledger_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that appear in the ledger more than once."""
    tables = Inputs(spark, data_dir)
    return audit.find_double_counted_lines(Orders.of(tables), tables.discount_setup)


LEDGER_DOUBLE_COUNTS_SQL = f"""
SELECT line_id, order_no, employee_cd, count(*) AS ledger_rows, count(DISTINCT discount_no) AS discounts,
       count(DISTINCT channel) AS channels, sum(total_price) - max(total_price) AS overstated
FROM ({LEDGER_ENTRIES_SQL})
GROUP BY ALL
HAVING count(*) > 1
"""


def discount_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee discounts whose amount does not match any rate allowed by policy."""
    tables = Inputs(spark, data_dir)
    return audit.audit_discount_rates(
        tables.order_line, tables.line_discount, tables.discount_setup
    )


DISCOUNT_RATE_AUDIT_SQL = f"""
WITH nearest AS (
    SELECT line_id, discount_price, paid_price + taken_off AS gross, discount_ratio AS member_rate,
           round(gross * discount_ratio * 0.01, 4)::DECIMAL(38, 4) AS expected, discount_price - expected AS excess
    FROM (SELECT *, row_number() OVER () AS discount_no FROM ({EMPLOYEE_DISCOUNTS_SQL}))
    JOIN order_line USING (order_id, line_id)
    JOIN (SELECT order_id, line_id, sum(discount_price) AS taken_off FROM line_discount GROUP BY ALL)
        USING (order_id, line_id)
    JOIN ({ALLOWED_RATES_SQL}) USING (group_id, brand_id)
    WHERE discount_ratio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY discount_no ORDER BY abs(excess), member_rate) = 1)
SELECT * FROM nearest WHERE abs(excess) >= 1
"""


def segment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly statement that charges employee discounts to accounting segments."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    publish_statement(
        order_ledger(Orders.of(tables), tables.discount_setup, tables.employee), store
    )
    return store.read(STATEMENT)


SEGMENT_SETTLEMENT_SQL = f"""
SELECT strftime(used_at, '%Y-%m') AS use_month, segment1, segment2, channel, count(*) AS ledger_rows,
       count(DISTINCT employee_cd) AS employees, count(DISTINCT order_no) AS orders, sum(qty)::BIGINT AS qty,
       coalesce(sum(member_price::DECIMAL(38, 4) * qty), 0) AS discount_amount,
       coalesce(sum(total_price), 0) AS sales_amount
FROM ({LEDGER_ENTRIES_SQL})
GROUP BY ALL
"""


def goods_claim_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and refunds per product across all orders."""
    tables = Inputs(spark, data_dir)
    return reports.compute_claim_rates(tables.order_line, tables.claim_line)


GOODS_CLAIM_RATES_SQL = f"""
SELECT goods_id, count(*) AS lines, count(claim_rows) AS claimed_lines,
       coalesce(sum(order_qty), 0)::BIGINT AS ordered_qty, coalesce(sum(cancel_qty), 0)::BIGINT AS cancelled_qty,
       coalesce(sum(paid_price), 0) AS paid_amount, coalesce(sum(claimed_amount), 0) AS claimed_amount,
       count(claim_rows) / count(*) AS claim_rate
FROM ({NET_LINES_SQL})
GROUP BY goods_id
"""


def claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative claims on employee orders by order month and months elapsed."""
    tables = Inputs(spark, data_dir)
    return reports.claim_aging(tables.order_header, tables.claim_line)


CLAIM_AGING_SQL = f"""
SELECT *, sum(claimed_amount) OVER (PARTITION BY order_month ORDER BY months_later) AS claimed_so_far
FROM (
    SELECT strftime(used_at, '%Y-%m') AS order_month, date_diff('month', used_at, claimed_at)::INT AS months_later,
           count(*) AS claim_rows, coalesce(sum(paid_price), 0) AS claimed_amount
    FROM claim_line JOIN ({EMPLOYEE_ORDERS_SQL}) USING (order_id)
    WHERE used_at IS NOT NULL
    GROUP BY ALL)
"""


def bulk_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who bought at least 30 units of one product within a 30-day window."""
    tables = Inputs(spark, data_dir)
    return reports.find_bulk_buyers(
        reports.get_employee_purchases(tables.order_header, tables.order_line)
    )


BULK_BUYING_SQL = f"""
SELECT employee_cd, goods_id, max(recent)::BIGINT AS peak_qty,
       first(used_at::DATE ORDER BY recent DESC, used_at) AS peak_day, sum(qty)::BIGINT AS total_qty
FROM (
    SELECT *, sum(qty) OVER (
        PARTITION BY employee_cd, goods_id ORDER BY used_at::DATE RANGE INTERVAL 29 DAYS PRECEDING) AS recent
    FROM ({NET_LINES_SQL}) JOIN ({EMPLOYEE_ORDERS_SQL}) USING (order_id)
    WHERE qty > 0 AND goods_id IS NOT NULL AND used_at IS NOT NULL)
GROUP BY ALL
HAVING peak_qty >= 30
"""


def frequent_goods_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that appear in at least five orders and at least 0.05% of all orders."""
    return bundles.find_frequent_itemsets(Inputs(spark, data_dir).order_line)


FREQUENT_GOODS_SETS_SQL = f"""
WITH RECURSIVE item AS (SELECT DISTINCT order_id, goods_id FROM ({LIVE_LINES_SQL}) WHERE goods_id IS NOT NULL),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM item),
held(goods_ids, order_id) AS (
    SELECT [goods_id], order_id FROM item
    UNION ALL
    SELECT list_append(goods_ids, goods_id), order_id
    FROM held JOIN item USING (order_id)
    WHERE goods_id > goods_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY goods_ids, goods_id) >= (SELECT greatest(5, n * 0.0005) FROM baskets))
SELECT goods_ids, len(goods_ids)::INT AS set_size, count(*) AS support, count(*) / (SELECT n FROM baskets) AS share
FROM held
WHERE len(goods_ids) > 1
GROUP BY goods_ids
"""
