"""Queries for the employee order ledger: individual transformations and full rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyroad.functions.money import null_to_zero
from tallyroad.jobs.ledger import (
    LEDGER,
    LEDGER_CHANGES,
    LEDGER_COLUMNS,
    publish_changes,
    rebuild_ledger,
)
from tallyroad.jobs.rollup import USAGE_STAGE, Scope, refresh_stage
from tallyroad.operators import policy
from tallyroad.operators.orders import ledger
from tallyroad.operators.orders.ledger import Orders
from tallyroad.plans.history import PREVIOUS_RUN_TIME, TODAY
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.schemas import create_small_dataframe
from tallyroad.sources.store import Store


def employee_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed by employees."""
    return ledger.filter_employee_orders(Inputs(spark, data_dir).order_header)


EMPLOYEE_ORDERS_SQL = "SELECT * FROM order_header WHERE trim(employee_cd, ' ') <> ''"


def employee_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line discounts with the employee discount type."""
    return ledger.filter_employee_discounts(Inputs(spark, data_dir).line_discount)


EMPLOYEE_DISCOUNTS_SQL = (
    f"SELECT * FROM line_discount WHERE discount_type = '{ledger.STAFF_DISCOUNT}'"
)


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active (not fully cancelled) order lines."""
    return ledger.filter_active_lines(Inputs(spark, data_dir).order_line)


LIVE_LINES_SQL = "SELECT * FROM order_line WHERE order_qty > coalesce(cancel_qty, 0)"


def claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by order line."""
    return ledger.aggregate_claims(Inputs(spark, data_dir).claim_line)


CLAIM_TOTALS_SQL = """
SELECT order_id, line_id, count(*) AS claim_rows, sum(paid_price) AS claimed_amount, max(claimed_at) AS last_claimed_at
FROM claim_line
GROUP BY ALL
"""


def attach_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their claim totals."""
    tables = Inputs(spark, data_dir)
    with_claims_df = ledger.attach_claims(tables.order_line, tables.claim_line)
    return with_claims_df.select(
        "order_id", "line_id", "paid_price", "claim_rows", "claimed_amount"
    )


NET_LINES_SQL = f"""
SELECT *, order_qty - coalesce(cancel_qty, 0) AS qty, paid_price - coalesce(claimed_amount, 0) AS total_price
FROM order_line LEFT JOIN ({CLAIM_TOTALS_SQL}) USING (order_id, line_id)
"""

ATTACH_CLAIMS_SQL = f"SELECT order_id, line_id, paid_price, claim_rows, claimed_amount FROM ({NET_LINES_SQL})"


def net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's quantity net of cancellations and price net of claims."""
    tables = Inputs(spark, data_dir)
    net_lines_df = ledger.with_net_amounts(
        ledger.attach_claims(tables.order_line, tables.claim_line)
    )
    return net_lines_df.select("line_id", "qty", "total_price")


NET_AMOUNTS_SQL = f"SELECT line_id, qty, total_price FROM ({NET_LINES_SQL})"


def _get_discounted_lines(tables: Inputs) -> DataFrame:
    return ledger.join_employee_discounts(
        ledger.get_employee_order_lines(tables.order_header, tables.order_line),
        tables.line_discount,
    )


def discounted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee discount on an active line with its order and product."""
    return _get_discounted_lines(Inputs(spark, data_dir)).select(
        "line_id",
        "order_no",
        "employee_cd",
        "used_at",
        "goods_id",
        "brand_id",
        "group_id",
        "discount_price",
    )


_DISCOUNTED_BASE_SQL = f"""
SELECT * FROM ({NET_LINES_SQL})
JOIN ({EMPLOYEE_ORDERS_SQL}) USING (order_id)
JOIN (SELECT *, row_number() OVER () AS discount_no FROM ({EMPLOYEE_DISCOUNTS_SQL})) USING (order_id, line_id)
WHERE qty > 0
"""

DISCOUNTED_LINES_SQL = f"""
SELECT line_id, order_no, employee_cd, used_at, goods_id, brand_id, group_id, discount_price FROM ({_DISCOUNTED_BASE_SQL})
"""


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount and price per ordered unit for each employee discount on an active line."""
    priced_df = ledger.with_unit_prices(_get_discounted_lines(Inputs(spark, data_dir)))
    return priced_df.select("line_id", "order_qty", "member_price", "member_sell_price")


# DuckDB divides decimals in floating point, so scale by 10,000 and round with integer arithmetic.
_PER_UNIT_TEMPLATE = """
((sign({amount}) * sign(order_qty)
  * ((2 * abs({amount}::DECIMAL(38, 4) * 10000)::HUGEINT + abs(order_qty)) // nullif(2 * abs(order_qty), 0))
 )::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4)
"""
_PRICED_LINES_SQL = f"""
SELECT *, {_PER_UNIT_TEMPLATE.format(amount="discount_price")} AS member_price,
       {_PER_UNIT_TEMPLATE.format(amount="paid_price")} AS member_sell_price
FROM ({_DISCOUNTED_BASE_SQL})
"""

UNIT_PRICES_SQL = f"SELECT line_id, order_qty, member_price, member_sell_price FROM ({_PRICED_LINES_SQL})"


def brand_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee discount on an active line to every channel in its brand's reverse mapping."""
    tables = Inputs(spark, data_dir)
    with_channels_df = policy.with_channels(
        _get_discounted_lines(tables), tables.discount_setup
    )
    return with_channels_df.select("line_id", "brand_id", "discount_price", "channel")


BRAND_CHANNEL_MAP_SQL = "SELECT brand_id, channel FROM discount_setup WHERE kind = 'channel_brand_map' AND direction = 'R'"

BRAND_CHANNELS_SQL = f"""
SELECT line_id, brand_id, discount_price, channel FROM ({_DISCOUNTED_BASE_SQL}) JOIN ({BRAND_CHANNEL_MAP_SQL}) USING (brand_id)
"""


def discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee discount on an active line to every applicable brand group and rate."""
    tables = Inputs(spark, data_dir)
    with_rates_df = policy.with_rates(
        _get_discounted_lines(tables), tables.discount_setup
    )
    return with_rates_df.select(
        "line_id", "group_id", "brand_id", "brand_group_id", "discount_ratio"
    )


ALLOWED_RATES_SQL = """
SELECT covers.group_id, holds.brand_id, rate.brand_group_id, rate.discount_ratio
FROM discount_setup rate
JOIN discount_setup covers ON covers.kind = 'group_brand_group' AND covers.brand_group_id = rate.brand_group_id
JOIN discount_setup holds ON holds.kind = 'brand_group_brand' AND holds.brand_group_id = rate.brand_group_id
WHERE rate.kind = 'brand_group'
"""

DISCOUNT_RATES_SQL = f"""
SELECT line_id, group_id, brand_id, brand_group_id, discount_ratio
FROM ({_DISCOUNTED_BASE_SQL}) JOIN ({ALLOWED_RATES_SQL}) USING (group_id, brand_id)
"""


def mapping_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases or employee discounts that each channel-brand mapping applies to."""
    tables = Inputs(spark, data_dir)

    def count_mapping_uses(
        fact_df: DataFrame, join_key: str, direction: str
    ) -> DataFrame:
        counts_df = policy.get_channel_brand_map(tables.discount_setup, direction).join(
            fact_df.groupBy(join_key).count(), join_key, "left"
        )
        use_count = null_to_zero("count").alias("uses")
        return counts_df.select(
            lit(direction).alias("direction"), "channel", "brand_id", use_count
        )

    purchases_df = count_mapping_uses(
        tables.usage_history, "channel", policy.CHANNEL_TO_BRAND
    )
    discounts_df = count_mapping_uses(
        ledger.filter_employee_discounts(tables.line_discount),
        "brand_id",
        policy.BRAND_TO_CHANNEL,
    )
    return purchases_df.unionByName(discounts_df)


MAPPING_DIRECTION_SQL = f"""
WITH pairs AS (SELECT direction, channel, brand_id FROM discount_setup WHERE kind = 'channel_brand_map')
SELECT pairs.*, coalesce(uses, 0) AS uses
FROM pairs LEFT JOIN (SELECT channel, count(*) AS uses FROM usage_history GROUP BY ALL) USING (channel)
WHERE direction = 'N'
UNION ALL
SELECT pairs.*, coalesce(uses, 0) AS uses
FROM pairs LEFT JOIN (SELECT brand_id, count(*) AS uses FROM ({EMPLOYEE_DISCOUNTS_SQL}) GROUP BY ALL) USING (brand_id)
WHERE direction = 'R'
"""


def ledger_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 17 ledger columns before the accounting segments are populated."""
    tables = Inputs(spark, data_dir)
    return ledger.select_ledger_columns(
        ledger.build_ledger_entries(Orders.of(tables), tables.discount_setup)
    )


_SEGMENTS_SQL = """
SELECT employee_cd, entry.segment1, entry.segment2 FROM (SELECT employee_cd, unnest(segments) AS entry FROM employee)
QUALIFY row_number() OVER (
    PARTITION BY employee_cd ORDER BY entry.segment1 DESC NULLS LAST, entry.segment2 DESC NULLS LAST) = 1
"""
LEDGER_ENTRIES_SQL = f"""
SELECT *, discount_ratio AS member_rate
FROM ({_PRICED_LINES_SQL})
JOIN ({BRAND_CHANNEL_MAP_SQL}) USING (brand_id)
JOIN ({ALLOWED_RATES_SQL}) USING (group_id, brand_id)
LEFT JOIN ({_SEGMENTS_SQL}) USING (employee_cd)
"""
_LEDGER_SQL = f"""
SELECT order_no AS master_order_no, employee_cd, used_at, channel, qty, goods_id, goods_name,
       member_price, member_rate, member_sell_price, total_price, line_seq, segment1, segment2,
       'N' AS settled, NULL::TIMESTAMP AS settled_at, order_no
FROM ({LEDGER_ENTRIES_SQL})
"""

LEDGER_PROJECTION_SQL = f"""
SELECT * REPLACE (NULL::VARCHAR AS segment1, NULL::VARCHAR AS segment2) FROM ({_LEDGER_SQL})
"""


def update_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each employee order with the employee's accounting segments."""
    tables = Inputs(spark, data_dir)
    with_segments_df = ledger.update_segments(
        ledger.filter_employee_orders(tables.order_header), tables.employee
    )
    return with_segments_df.select("order_id", "employee_cd", "segment1", "segment2")


UPDATE_SEGMENTS_SQL = f"""
SELECT order_id, employee_cd, segment1, segment2
FROM ({EMPLOYEE_ORDERS_SQL}) LEFT JOIN ({_SEGMENTS_SQL}) USING (employee_cd)
"""


def employee_order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger after a full rebuild."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    rebuild_ledger(Orders.of(tables), tables.discount_setup, tables.employee, store)
    return store.read(LEDGER).select(*LEDGER_COLUMNS)


EMPLOYEE_ORDER_LEDGER_SQL = _LEDGER_SQL


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger after the current rebuild overwrites the previous one."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    for orders in (Orders.of(tables).before(PREVIOUS_RUN_TIME), Orders.of(tables)):
        rebuild_ledger(orders, tables.discount_setup, tables.employee, store)
    return store.read(LEDGER).select(*LEDGER_COLUMNS)


FULL_REFRESH_SQL = _LEDGER_SQL


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded row counts reported by the current staging refresh and ledger rebuild."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    row_counts = {
        USAGE_STAGE.name: refresh_stage(
            tables.usage_history, store, Scope.as_of(TODAY)
        ),
        LEDGER.name: rebuild_ledger(
            Orders.of(tables), tables.discount_setup, tables.employee, store
        ),
    }
    return create_small_dataframe(
        spark, list(row_counts.items()), {"target": "string", "row_count": "bigint"}
    )


LOAD_COUNTS_SQL = f"""
SELECT 'usage_stage' AS target, count(DISTINCT (employee_cd, channel, date_trunc('month', used_at))) AS row_count
FROM usage_history WHERE used_at > '2021-05-01'
UNION ALL SELECT 'order_ledger', count(*) FROM ({LEDGER_ENTRIES_SQL})
"""


def ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored diff (removed and added rows) between the previous and current ledgers."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    orders = Orders.of(tables)
    setup_df = tables.discount_setup
    previous_df = ledger.build_ledger_entries(
        orders.before(PREVIOUS_RUN_TIME), setup_df
    )
    publish_changes(previous_df, ledger.build_ledger_entries(orders, setup_df), store)
    return store.read(LEDGER_CHANGES)


# Current ledger rows, each with a flag for whether it was in the previous ledger and its previous total.
PREVIOUS_AND_CURRENT_ENTRIES_SQL = f"""
SELECT *, coalesce(used_at < '2021-05-01', false) AS was_there, paid_price - coalesce(claimed_then, 0) AS old_total
FROM ({LEDGER_ENTRIES_SQL})
LEFT JOIN (
    SELECT order_id, line_id, sum(paid_price) AS claimed_then
    FROM claim_line WHERE claimed_at < '2021-05-01' GROUP BY ALL) USING (order_id, line_id)
"""

LEDGER_CHANGES_SQL = f"""
WITH entries AS ({PREVIOUS_AND_CURRENT_ENTRIES_SQL})
SELECT order_no, line_seq, employee_cd, channel, qty, member_price, member_rate, total_price,
       if(sum(step) > 0, 'add', 'remove') AS change, abs(sum(step))::BIGINT AS copies
FROM (
    SELECT *, 1 AS step FROM entries
    UNION ALL SELECT * REPLACE (old_total AS total_price), -1 FROM entries WHERE was_there)
GROUP BY ALL
HAVING sum(step) <> 0
"""
