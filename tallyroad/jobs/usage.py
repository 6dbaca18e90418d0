"""Usage load jobs: purchase validation, incremental monthly totals and persisted sketches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyroad.functions.money import TOTAL_TYPE
from tallyroad.jobs.journals import Journal
from tallyroad.operators.usage import audit, sketches
from tallyroad.operators.usage.monthly import sum_aggs, aggregate_monthly_usage
from tallyroad.sources.schemas import INPUT_COLUMNS, require_columns
from tallyroad.sources.store import Store, Table, month_partition_expr

log = logging.getLogger(__name__)

_USAGE_COLUMNS = INPUT_COLUMNS["usage_history"]

CLEAN_USAGE = Table(
    "clean_usage",
    {**_USAGE_COLUMNS, "times_sent": "bigint"},
    divided_by=month_partition_expr("used_at"),
)
QUARANTINE = Table("usage_quarantine", {**_USAGE_COLUMNS, "status": "string"})
_GROUP_COLUMNS = dict.fromkeys(("employee_cd", "channel", "use_month"), "string")
USAGE_TOTALS = Journal(
    Table(
        "usage_totals",
        {
            **_GROUP_COLUMNS,
            "row_count": "bigint",
            "amount": TOTAL_TYPE,
            "last_batch": "int",
        },
        "use_month",
    ),
    lambda df: df.groupBy(*_GROUP_COLUMNS).agg(
        *sum_aggs("row_count", "amount"), F.max("last_batch").alias("last_batch")
    ),
)
EMPLOYEE_SKETCHES = Table(
    "employee_sketch",
    {
        "channel": "string",
        "use_month": "string",
        "row_count": "bigint",
        "sketch": "binary",
    },
)


def load_validated(usage_df: DataFrame, store: Store) -> DataFrame:
    """Route each usage row to the clean table or to quarantine, and return a summary of the stored rows."""
    require_columns("usage_history", usage_df.columns, _USAGE_COLUMNS)
    with store.release() as release:
        accepted_count = release.replace(
            CLEAN_USAGE, audit.deduplicate_valid_purchases(usage_df)
        )
        clean_df = release.read(CLEAN_USAGE)
        rejected_count = release.replace(
            QUARANTINE, audit.get_rejected_rows(usage_df, clean_df)
        )
    log.info("%d rows accepted, %d quarantined", accepted_count, rejected_count)
    accepted_df = clean_df.select(*_USAGE_COLUMNS, lit("accepted").alias("status"))
    return audit.summarize_loads(accepted_df.unionByName(release.read(QUARANTINE)))


def merge_usage_batch(usage_df: DataFrame, batch_id: int, store: Store) -> bool:
    """Idempotently add a batch to the monthly totals. Return False if it was already applied.

    Late-arriving rows are always accepted. Only the batch's own totals are written; they are summed on read.
    """
    totals_df = aggregate_monthly_usage(usage_df).withColumn(
        "last_batch", lit(batch_id)
    )
    table = USAGE_TOTALS.entries
    return store.apply_once(
        table.name, batch_id, lambda release: release.append(table, totals_df)
    )


def estimate_active_employees(usage_df: DataFrame, store: Store) -> DataFrame:
    """Store a sketch per channel and month, and estimate all distinct employee counts from the stored sketches."""
    with store.release() as release:
        release.replace(EMPLOYEE_SKETCHES, sketches.build_employee_sketches(usage_df))
    return sketches.active_employees(release.read(EMPLOYEE_SKETCHES))
