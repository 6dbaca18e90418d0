"""Individual steps and end-to-end runs of the employee discount rollup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyroad.functions import dates
from tallyroad.jobs import rollup
from tallyroad.jobs.rollup import DISCOUNT_USAGE, USAGE_STAGE, Scope
from tallyroad.jobs.usage import USAGE_TOTALS, merge_usage_batch
from tallyroad.operators import policy, rows
from tallyroad.operators.usage import monthly
from tallyroad.plans.history import FIRST_MONTH, FIRST_ROLLUP_TIME, TODAY
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.store import Store

TEST_ACCOUNT = "test"
# The sales channels that the channel reload is limited to.
RELOADED_CHANNELS = ("471", "FD2", "533", "LDS")

_CUTOFF = dates.cutoff_month(TODAY)

USAGE_AMOUNTS_SQL = """
SELECT *, strftime(used_at, '%Y-%m') AS use_month, member_price::DECIMAL(38, 4) * qty AS amount FROM usage_history
"""
DATED_USAGE_SQL = f"{USAGE_AMOUNTS_SQL} WHERE used_at IS NOT NULL"


def bound_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage loaded since the first rollup, passing the timestamp as a bind parameter."""
    usage = Inputs(spark, data_dir).usage_history
    return rows.filter_with_params(
        usage,
        "loaded_at >= to_timestamp_ntz(:since)",
        {"since": str(FIRST_ROLLUP_TIME)},
    )


BOUND_SCAN_SQL = "SELECT * FROM usage_history WHERE loaded_at >= '2021-05-16'"


def usage_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to today's rollup: purchases made strictly after the start of last month."""
    return monthly.filter_usage_since(Inputs(spark, data_dir).usage_history, _CUTOFF)


USAGE_SINCE_SQL = "SELECT * FROM usage_history WHERE used_at > '2021-05-01'"


def channel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases to the channels included in the channel reload."""
    return monthly.filter_by_channels(
        Inputs(spark, data_dir).usage_history, RELOADED_CHANNELS
    )


_RELOADED_CHANNELS_PREDICATE = f"channel IN {RELOADED_CHANNELS}"

CHANNEL_FILTER_SQL = f"SELECT * FROM usage_history WHERE {_RELOADED_CHANNELS_PREDICATE}"


def key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases for the test account."""
    return rows.filter_by_key(
        Inputs(spark, data_dir).usage_history, {"employee_cd": TEST_ACCOUNT}
    )


KEY_FILTER_SQL = "SELECT * FROM usage_history WHERE employee_cd = 'test'"


def usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test account's purchases by month and channel."""
    return monthly.usage_counts(Inputs(spark, data_dir).usage_history, TEST_ACCOUNT)


USAGE_COUNTS_SQL = f"""
SELECT employee_cd, use_month, channel, count(*) AS row_count
FROM ({USAGE_AMOUNTS_SQL}) WHERE employee_cd = 'test' GROUP BY ALL
"""


def month_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its month label and month start date."""
    month_label = dates.format_month("used_at")
    return Inputs(spark, data_dir).usage_history.select(
        "employee_cd",
        "used_at",
        month_label.alias("use_month"),
        dates.month_start_date(month_label).alias("month_start"),
    )


MONTH_BUCKETS_SQL = f"""
SELECT employee_cd, used_at, use_month, date_trunc('month', used_at)::DATE AS month_start FROM ({USAGE_AMOUNTS_SQL})
"""


def month_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one- and two-month lookback cutoffs per load date, with the row count within each lookback."""
    usage = Inputs(spark, data_dir).usage_history
    one_month_cutoff = dates.cutoff_start_date("loaded_at", 1)
    two_month_cutoff = dates.cutoff_start_date("loaded_at", 2)
    return usage.groupBy(
        col("loaded_at").cast("date").alias("as_of"),
        dates.format_month(one_month_cutoff).alias("one_month_back"),
        dates.format_compact_date(two_month_cutoff).alias("two_months_back"),
    ).agg(
        count(lit(1)).alias("loaded"),
        count_if(col("used_at") > one_month_cutoff.cast("timestamp_ntz")).alias(
            "within_one"
        ),
        count_if(col("used_at") > two_month_cutoff.cast("timestamp_ntz")).alias(
            "within_two"
        ),
    )


MONTH_CUTOFFS_SQL = """
SELECT loaded_at::DATE AS as_of, strftime(near, '%Y-%m') AS one_month_back, strftime(far, '%Y%m%d') AS two_months_back,
       count(*) AS loaded, count(*) FILTER (used_at > near) AS within_one, count(*) FILTER (used_at > far) AS within_two
FROM (
    SELECT *, date_trunc('month', loaded_at) - INTERVAL 1 MONTH AS near, near - INTERVAL 1 MONTH AS far
    FROM usage_history)
GROUP BY ALL
"""


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full usage history into row counts and amounts by employee, channel and month."""
    return monthly.aggregate_monthly_usage(Inputs(spark, data_dir).usage_history)


MONTHLY_USAGE_SQL = f"""
SELECT employee_cd, channel, use_month, count(*) AS row_count, sum(amount) AS amount FROM ({DATED_USAGE_SQL}) GROUP BY ALL
"""


def months_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals from last month onward."""
    return monthly.aggregate_monthly_usage_since(
        Inputs(spark, data_dir).usage_history, _CUTOFF
    )


MONTHS_SINCE_SQL = f"SELECT * FROM ({MONTHLY_USAGE_SQL}) WHERE use_month >= '2021-05'"


def channel_brand_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each monthly total to every brand and brand group mapped to its channel."""
    tables = Inputs(spark, data_dir)
    joined = monthly.with_brand_groups(
        monthly.aggregate_monthly_usage(tables.usage_history), tables.discount_setup
    )
    return joined.select(
        "employee_cd", "channel", "use_month", "amount", "brand_id", "brand_group_id"
    )


_CHANNEL_BRAND_GROUPS = """
SELECT m.channel, m.brand_id, b.brand_group_id
FROM discount_setup m JOIN discount_setup b ON b.kind = 'brand_group_brand' AND b.brand_id = m.brand_id
WHERE m.kind = 'channel_brand_map' AND m.direction = 'N' AND m.channel IS NOT NULL
"""

CHANNEL_BRAND_GROUPS_SQL = f"""
SELECT employee_cd, channel, use_month, amount, brand_id, brand_group_id
FROM ({MONTHLY_USAGE_SQL}) JOIN ({_CHANNEL_BRAND_GROUPS}) USING (channel)
"""


def employee_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount groups that purchases are attributed to for each employee and channel."""
    tables = Inputs(spark, data_dir)
    return policy.employee_entitlements(
        tables.employee, policy.count_policy_paths(tables.discount_setup)
    )


POLICY_JOIN_PATHS = f"""
SELECT e.employee_cd, c.channel, covers.group_id
FROM ({_CHANNEL_BRAND_GROUPS}) c
JOIN discount_setup covers ON covers.kind = 'group_brand_group' AND covers.brand_group_id = c.brand_group_id
JOIN discount_setup g ON g.kind = 'discount_group' AND g.group_id = covers.group_id
JOIN discount_setup p ON p.kind = 'legal_policy' AND p.policy_id = g.policy_id
JOIN employee e ON e.legal_cd = p.legal_cd
"""

EMPLOYEE_ENTITLEMENTS_SQL = (
    f"SELECT *, count(*) AS chains FROM ({POLICY_JOIN_PATHS}) GROUP BY ALL"
)


def _build_attributed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Inputs(spark, data_dir)
    path_counts = policy.count_policy_paths(tables.discount_setup)
    return monthly.attribute_usage(
        monthly.aggregate_monthly_usage(tables.usage_history),
        tables.employee,
        path_counts,
    )


def attribute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each monthly total to its discount groups, with the number of policy join paths to each."""
    return _build_attributed_usage(spark, data_dir).select(
        "employee_cd", "channel", "use_month", "amount", "group_id", "chains"
    )


ATTRIBUTE_USAGE_SQL = f"""
SELECT employee_cd, channel, use_month, amount, group_id, chains
FROM ({MONTHLY_USAGE_SQL}) JOIN ({EMPLOYEE_ENTITLEMENTS_SQL}) USING (employee_cd, channel)
"""


def group_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the full usage history by employee, discount group and month."""
    return monthly.group_usage(_build_attributed_usage(spark, data_dir))


# Derives the target table from the purchases in a CTE named ``counted``.
_USAGE_BY_GROUP = f"""
SELECT employee_cd, group_id, date_trunc('month', used_at)::DATE AS month_start, sum(amount) AS amount
FROM counted JOIN ({POLICY_JOIN_PATHS}) USING (employee_cd, channel)
GROUP BY ALL
"""

GROUP_USAGE_SQL = f"WITH counted AS ({DATED_USAGE_SQL}) {_USAGE_BY_GROUP}"


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the full attributed usage history into an empty target table and return the table."""
    store = Store.temporary(spark)
    with store.release() as release:
        release.append(DISCOUNT_USAGE, group_usage(spark, data_dir))
    return store.read(DISCOUNT_USAGE)


INSERT_SELECT_SQL = GROUP_USAGE_SQL


def replace_from_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after overwriting its recent months with only purchases made before today.

    Future months are cleared even though they have no replacement rows.
    """
    usage = Inputs(spark, data_dir).usage_history
    store = Store.temporary(spark)
    rollup.refresh_stage(usage, store, Scope(FIRST_MONTH, inclusive=True))
    past_usage = rows.filter_before(
        usage, "used_at", datetime.combine(TODAY, datetime.min.time())
    )
    rollup.refresh_stage(past_usage, store, Scope.as_of(TODAY, inclusive=True))
    return store.read(USAGE_STAGE)


REPLACE_FROM_MONTH_SQL = f"""
SELECT employee_cd, channel, use_month, sum(amount) AS amount
FROM ({USAGE_AMOUNTS_SQL}) WHERE used_at >= '2020-01-01' AND used_at < '2021-06-30' GROUP BY ALL
"""


def _build_rollup_runs(usage: DataFrame) -> list[tuple[DataFrame, Scope]]:
    return [
        (rows.filter_before(usage, "loaded_at", FIRST_ROLLUP_TIME), Scope(FIRST_MONTH)),
        (usage, Scope.as_of(TODAY)),
    ]


def _run_two_rollups(tables: Inputs, path_counts: DataFrame) -> Store:
    store = Store.temporary(path_counts.sparkSession)
    for usage, scope in _build_rollup_runs(tables.usage_history):
        rollup.run_rollup(usage, tables.employee, path_counts, store, scope)
    return store


# Purchases included in the totals after the initial run and today's run.
_PROCESSED_USAGE = f"""
SELECT * FROM ({USAGE_AMOUNTS_SQL})
WHERE used_at > '2021-05-01' OR used_at > '2020-01-01' AND used_at < '2021-05-01' AND loaded_at < '2021-05-16'
"""


def usage_stage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after the initial run and today's run."""
    store = Store.temporary(spark)
    for usage, scope in _build_rollup_runs(Inputs(spark, data_dir).usage_history):
        rollup.refresh_stage(usage, store, scope)
    return store.read(USAGE_STAGE)


USAGE_STAGE_REFRESH_SQL = f"""
SELECT employee_cd, channel, use_month, sum(amount) AS amount FROM ({_PROCESSED_USAGE}) GROUP BY ALL
"""


def employee_discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored discount usage by employee, group and month after the initial run and today's run."""
    tables = Inputs(spark, data_dir)
    return _run_two_rollups(
        tables, policy.count_policy_paths(tables.discount_setup)
    ).read(DISCOUNT_USAGE)


EMPLOYEE_DISCOUNT_ROLLUP_SQL = f"WITH counted AS ({_PROCESSED_USAGE}) {_USAGE_BY_GROUP}"


def rollup_channel_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table after an additional run that reads only ``RELOADED_CHANNELS``."""
    tables = Inputs(spark, data_dir)
    path_counts = policy.count_policy_paths(tables.discount_setup)
    store = _run_two_rollups(tables, path_counts)
    scope = Scope.as_of(TODAY, channels=RELOADED_CHANNELS)
    rollup.run_rollup(tables.usage_history, tables.employee, path_counts, store, scope)
    return store.read(DISCOUNT_USAGE)


ROLLUP_CHANNEL_RELOAD_SQL = f"""
WITH counted AS (SELECT * FROM ({_PROCESSED_USAGE}) WHERE use_month < '2021-05' OR {_RELOADED_CHANNELS_PREDICATE}) {_USAGE_BY_GROUP}
"""


def rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table after a backfill from July 2020, with each row's previous amount."""
    tables = Inputs(spark, data_dir)
    path_counts = policy.count_policy_paths(tables.discount_setup)
    store = _run_two_rollups(tables, path_counts)
    before_backfill = store.read(DISCOUNT_USAGE)
    rollup.run_rollup(
        tables.usage_history,
        tables.employee,
        path_counts,
        store,
        Scope("2020-07", inclusive=True),
    )
    return rollup.restatements(before_backfill, store.read(DISCOUNT_USAGE))


ROLLUP_BACKFILL_SQL = f"""
WITH was AS ({EMPLOYEE_DISCOUNT_ROLLUP_SQL}),
now AS (
    WITH counted AS (
        SELECT * FROM ({_PROCESSED_USAGE}) WHERE use_month < '2020-07'
        UNION ALL SELECT * FROM ({USAGE_AMOUNTS_SQL}) WHERE use_month >= '2020-07')
    {_USAGE_BY_GROUP})
SELECT now.*, was.amount AS previous_amount,
       CASE WHEN was.group_id IS NULL THEN 'new'
            WHEN was.amount IS DISTINCT FROM now.amount THEN 'restated' ELSE 'same' END AS change
FROM now LEFT JOIN was USING (employee_cd, group_id, month_start)
"""


def usage_stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals after upserting the history in three batches and replaying the last batch."""
    usage = Inputs(spark, data_dir).usage_history
    store = Store.temporary(spark)
    loaded_at = col("loaded_at")
    batch2_start = dates.timestamp_ntz_literal(datetime(2021, 1, 1))
    batch3_start = dates.timestamp_ntz_literal(FIRST_ROLLUP_TIME)
    batch_filters = {
        1: loaded_at < batch2_start,
        2: (loaded_at >= batch2_start) & (loaded_at < batch3_start),
        3: loaded_at >= batch3_start,
    }
    for batch_id in (1, 2, 3, 3):
        merge_usage_batch(usage.where(batch_filters[batch_id]), batch_id, store)
    return USAGE_TOTALS.read(store)


USAGE_STAGE_UPSERT_SQL = f"""
SELECT employee_cd, channel, use_month, count(*) AS row_count, sum(amount) AS amount,
       max(CASE WHEN loaded_at < '2021-01-01' THEN 1 WHEN loaded_at < '2021-05-16' THEN 2 ELSE 3 END) AS last_batch
FROM ({DATED_USAGE_SQL})
GROUP BY ALL
"""
