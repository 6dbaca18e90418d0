"""Predict the probability of a near-term claim on an order line, which makes its ledger total provisional."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    split,
)

from tallyroad.functions.text import has_code
from tallyroad.models.risk import RiskModel
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.orders.ledger import LINE_KEYS

CLAIM_RISK = RiskModel(
    name="claim_risk",
    keys=("line_id",),
    label="claimed",
    related_by="order_id",
    traits=("article", "name_words", "buyer"),
    measures=("log_qty", "log_price", "by_staff"),
    prior_rows=20,
)


def build_claim_examples(
    headers: DataFrame,
    lines: DataFrame,
    claims: DataFrame,
    claim_window: timedelta = timedelta(days=30),
) -> DataFrame:
    """Build one example per dated order line, with features as of payment and a ``claimed`` label for the window.

    Product name tokens let the model generalise to new products from the claim history of similar ones.
    """
    first_claims = claims.groupBy(*LINE_KEYS).agg(
        F.min("claimed_at").alias("claimed_at")
    )
    dated_lines = lookup_join(
        lines, headers.where(col("used_at").isNotNull()), ["order_id"]
    )
    return dated_lines.join(first_claims, list(LINE_KEYS), "left").select(
        *LINE_KEYS,
        "used_at",
        coalesce(
            col("claimed_at") <= col("used_at") + lit(claim_window), lit(False)
        ).alias("claimed"),
        array(col("goods_id").cast("string")).alias("article"),
        array_distinct(split("goods_name", " ")).alias("name_words"),
        array("employee_cd").alias("buyer"),
        log1p(greatest("order_qty", lit(0))).alias("log_qty"),
        log1p(greatest("paid_price", lit(0))).alias("log_price"),
        has_code("employee_cd").alias("by_staff"),
    )
