"""Binary classification on high-cardinality categorical features, such as product or road.

Target-encoding statistics are aggregated in Spark and stored as a table, so they scale to any cardinality.
The regression then uses just two inputs per categorical feature: its lift (relative risk) and novelty (rarity).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyroad.functions.money import null_to_zero
from tallyroad.models.logistic import (
    WEIGHT_COLUMNS,
    fit_logistic_regression,
    probability,
)
from tallyroad.models.quality import save_model_metrics, compute_risk_metrics
from tallyroad.operators.joins import lookup_join
from tallyroad.sources.scratch import materialize
from tallyroad.sources.store import Store, Table

_NUM_FOLDS = 5
_FIXED_POINT_SCALE = 1e9
_ALL_ROWS = "(every row)"


@dataclass(frozen=True)
class RiskModel:
    """A target-encoded logistic regression model, configured by its input columns.

    ``keys`` identify a row. Rows with the same ``related_by`` value are not independent and share a fold.
    ``traits`` are categorical features (string arrays) and ``measures`` are non-null numeric features.
    ``prior_rows`` is the smoothing pseudo-count that shrinks rare categories towards the base rate.
    """

    name: str
    keys: tuple[str, ...]
    label: str
    related_by: str
    traits: tuple[str, ...]
    measures: tuple[str, ...]
    prior_rows: float

    @property
    def records(self) -> Table:
        """The target statistics table: total and positive row counts per category and fold."""
        count_cols = dict.fromkeys(("rows", "positives"), "array<bigint>")
        return Table(
            f"{self.name}_record", {"trait": "string", "value": "bigint", **count_cols}
        )

    @property
    def weights(self) -> Table:
        """The regression weights table."""
        return Table(f"{self.name}_weight", WEIGHT_COLUMNS)

    def fit(self, examples: DataFrame, store: Store) -> None:
        """Fit on labelled rows and save the target statistics and weights in one release.

        Rows are encoded with out-of-fold statistics to prevent target leakage, which would make
        rare categories look far more predictive than they are.
        """
        exploded = self._values(
            examples, pmod(F.hash(self.related_by), lit(_NUM_FOLDS))
        )

        def count_per_fold(condition: Column) -> Column:
            return array(
                *(
                    count_if((col("fold") == fold) & condition)
                    for fold in range(_NUM_FOLDS)
                )
            )

        stats = exploded.groupBy("trait", "value").agg(
            count_per_fold(lit(True)).alias("rows"),
            count_per_fold(col(self.label)).alias("positives"),
        )
        with store.release() as release:
            release.replace(self.records, stats)
            encoded, feature_cols = self._describe(exploded, release.read(self.records))
            release.replace(
                self.weights, fit_logistic_regression(encoded, feature_cols, self.label)
            )

    def score(self, df: DataFrame, store: Store) -> DataFrame:
        """Score rows with the saved model, returning their keys, label (if present) and ``risk``."""
        snapshot = store.snapshot()
        encoded, _ = self._describe(
            self._values(df, lit(-1)), snapshot.read(self.records)
        )
        label_cols = [self.label] if self.label in df.columns else []
        return encoded.select(
            *self.keys,
            *label_cols,
            probability(snapshot.read(self.weights)).alias("risk"),
        )

    def validate(self, held_out: DataFrame, store: Store) -> DataFrame:
        """Score held-out labelled rows and save the evaluation metrics."""
        scored = materialize(self.score(held_out, store))
        save_model_metrics(store, self.name, compute_risk_metrics(scored, self.label))
        return scored

    def _values(self, df: DataFrame, fold: Column) -> DataFrame:
        """Explode examples into one row per category, plus a shared sentinel category for the base rate."""

        def hash_categories(trait: str, values: Column) -> Column:
            return transform(
                values,
                lambda v: struct(lit(trait).alias("trait"), xxhash64(v).alias("value")),
            )

        arrays = (
            hash_categories(trait, coalesce(trait, array())) for trait in self.traits
        )
        base_cols = [
            name
            for name in (*self.keys, self.label, *self.measures)
            if name in df.columns
        ]
        return df.select(
            *base_cols,
            fold.alias("fold"),
            inline(concat(hash_categories(_ALL_ROWS, lit([""])), *arrays)),
        )

    def _describe(
        self, exploded: DataFrame, stats: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Target-encode categories and aggregate to one row per example. Also return the feature column names."""

        def sum_folds(counts_col: str) -> Column:
            return F.expr(
                " + ".join(f"{counts_col}[{fold}]" for fold in range(_NUM_FOLDS))
            )

        overall = stats.where(col("trait") == _ALL_ROWS).select(
            (sum_folds("positives") + 1) / (sum_folds("rows") + 2)
        )
        (base_rate,) = overall.first() or (0.5,)
        total, positives = (
            null_to_zero(sum_folds(c)) - null_to_zero(get(c, col("fold")))
            for c in ("rows", "positives")
        )
        lift = log(
            (positives / base_rate + self.prior_rows)
            / ((total - positives) / (1 - base_rate) + self.prior_rows)
        )
        # Fixed-point sums are order-independent, so identical rows get exactly the same risk score.
        category_scores = lookup_join(
            exploded, stats, ["trait", "value"], "left"
        ).withColumns(
            {
                "lift": (lift * _FIXED_POINT_SCALE).cast("long"),
                "novelty": (_FIXED_POINT_SCALE / sqrt(total + 1)).cast("long"),
            }
        )
        features = {
            f"{trait}_{metric}": F.sum(
                when(col("trait") == trait, col(metric)).otherwise(0)
            )
            / _FIXED_POINT_SCALE
            for trait in self.traits
            for metric in ("lift", "novelty")
        }
        group_cols = [
            name for name in exploded.columns if name not in ("trait", "value", "fold")
        ]
        encoded = category_scores.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in features.items())
        )
        return encoded, [*features, *self.measures]
