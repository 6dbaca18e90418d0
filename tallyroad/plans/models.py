"""Queries that train models on earlier data and apply them to later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyroad.functions.dates import cutoff_month, timestamp_ntz_literal
from tallyroad.models import (
    abuse,
    address_matcher,
    address_tagger,
    forecast,
    recommendations,
    usage_clusters,
)
from tallyroad.models.address_miss import ADDRESS_MISS, build_miss_examples
from tallyroad.models.claim_risk import CLAIM_RISK, build_claim_examples
from tallyroad.operators.address.lookup import Lookup
from tallyroad.operators.address.typed import (
    get_all_eligible_addresses,
    union_raw_addresses,
)
from tallyroad.operators.orders.ledger import Orders
from tallyroad.operators.orders.reports import get_employee_purchases
from tallyroad.operators.rows import filter_before
from tallyroad.plans.history import TODAY
from tallyroad.sources.inputs import Inputs
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import Store

TRAINING_CUTOFF = datetime(2021, 1, 1)


def _split(
    df: DataFrame, time_column: str, cutoff: datetime = TRAINING_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    return filter_before(df, time_column, cutoff), df.where(
        col(time_column) >= timestamp_ntz_literal(cutoff)
    )


def claim_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claim risk for order lines from February to May 2021 with a model trained on 2020.

    January is excluded because it overlaps the claim window of the last training lines, and June
    because its own 30-day claim window is still open.
    """
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    examples_df = materialize(
        build_claim_examples(tables.order_header, tables.order_line, tables.claim_line)
    )
    CLAIM_RISK.fit(filter_before(examples_df, "used_at", TRAINING_CUTOFF), store)
    _, holdout_df = _split(
        filter_before(examples_df, "used_at", datetime(2021, 6, 1)),
        "used_at",
        datetime(2021, 2, 1),
    )
    return CLAIM_RISK.validate(holdout_df, store)


def address_miss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lookup miss risk for addresses saved in 2021 with a model trained on earlier addresses."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    eligible_df = get_all_eligible_addresses(
        tables.address_book, tables.delivery_address
    )
    examples_df = materialize(
        build_miss_examples(eligible_df, Lookup.from_replies(tables.lookup_response))
    )
    train_df, holdout_df = _split(examples_df, "saved_at")
    ADDRESS_MISS.fit(train_df, store)
    return ADDRESS_MISS.validate(holdout_df, store)


def learned_address_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the building for unmatched `addr` values from 2021, using the `street_addr` match as ground truth."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    examples_df = materialize(
        address_matcher.build_matcher_examples(
            tables.delivery_address, tables.gazetteer
        )
    )
    train_df, holdout_df = _split(examples_df, "saved_at")
    address_matcher.fit_matcher(train_df, tables.gazetteer, store)
    predictions_df = address_matcher.validate_matcher(holdout_df, store)
    return predictions_df.select(
        "customer_id", "seq", "true_code", "predicted_code", "confidence"
    )


def address_part_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw address into components with a tagger trained on addresses saved before 2021."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    tokenized_df = materialize(
        address_tagger.split_words(
            union_raw_addresses(tables.address_book, tables.delivery_address)
        )
    )
    train_df, holdout_df = _split(
        address_tagger.label_by_gazetteer(tokenized_df, tables.gazetteer), "saved_at"
    )
    address_tagger.fit_tagger(train_df, store)
    address_tagger.validate_tagger(holdout_df, store)
    return address_tagger.tag_parts(tokenized_df, store)


def address_tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-component agreement between human annotators and a tagger trained without manual labels."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    tokenized_df = materialize(
        address_tagger.split_words(
            union_raw_addresses(tables.address_book, tables.delivery_address)
        )
    )
    address_tagger.fit_tagger(
        address_tagger.label_by_gazetteer(tokenized_df, tables.gazetteer), store
    )
    return address_tagger.compute_annotator_agreement(tables.address_label, store)


def usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's June 2021 usage forecast as of June 1, with actuals for May and June."""
    month = cutoff_month(TODAY, months_back=0)
    return forecast.forecast_month(
        Inputs(spark, data_dir).usage_history, month, Store.temporary(spark)
    )


def employee_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee to one of five clusters based on their purchase channels."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    usage_clusters.cluster_employees(tables.usage_history, tables.employee, store)
    return store.read(usage_clusters.CLUSTER_MEMBERS)


def goods_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per employee with a model trained on purchases before March 2021."""
    tables = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    train_df, holdout_df = _split(
        get_employee_purchases(tables.order_header, tables.order_line),
        "used_at",
        datetime(2021, 3, 1),
    )
    recommendations.generate_recommendations(train_df, store)
    recommendations.evaluate_recommendations(holdout_df, store)
    return store.read(recommendations.RECOMMENDATIONS)


def discount_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by discount usage anomaly score, including the signals behind each score."""
    tables = Inputs(spark, data_dir)
    return abuse.compute_abuse_scores(
        abuse.compute_abuse_signals(
            tables.usage_history, Orders.of(tables), tables.employee
        )
    )
