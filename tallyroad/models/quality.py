"""Held-out evaluation metrics for all models, stored in a shared table."""

import logging
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tallyroad.sources.schemas import create_small_dataframe
from tallyroad.sources.store import Store, Table, only

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    {"model": "string", "metric": "string", "value": "double"},
    divided_by="model",
)


def save_model_metrics(
    store: Store, model: str, metrics: Mapping[str, float | None]
) -> None:
    """Log and save a model's metrics, overwriting its previous ones."""
    log.info("%s on held-out rows: %s", model, dict(metrics))
    rows = [
        (model, metric, None if value is None else float(value))
        for metric, value in metrics.items()
    ]
    with store.release() as release:
        release.replace(
            MODEL_QUALITY,
            create_small_dataframe(store.spark, rows, MODEL_QUALITY.columns),
            only(model),
        )


def load_model_metrics(store: Store, model: str) -> dict[str, float | None]:
    """Load the latest saved metrics for a model."""
    return dict(
        store.read(MODEL_QUALITY, only(model)).select("metric", "value").collect()
    )


def compute_risk_metrics(scored: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute ROC AUC and overall calibration metrics for ``risk`` against a boolean label."""
    label = col(label_col).cast("double")
    summary = scored.agg(
        count("risk").alias("rows"),
        avg(label).alias("share"),
        avg("risk").alias("mean_risk"),
    )
    metrics = summary.first().asDict()
    has_both_classes = 0 < (metrics["share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        **metrics,
        "auc": (
            evaluator.evaluate(scored.select("risk", label.alias("label")))
            if has_both_classes
            else None
        ),
    }
