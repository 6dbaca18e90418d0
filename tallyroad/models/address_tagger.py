"""Parse free-form addresses into components with a trained token tagger instead of fixed patterns.

Training labels come from weak supervision, so no manual annotation is needed. When two adjacent
tokens match a district and one of its roads or neighbourhoods in the gazetteer, the other tokens
are labelled by relative position. The tagger generalises from these examples to misspelt, new and
incomplete addresses. The mapping from raw to official province names is learned the same way.
"""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyroad.functions.address import clean_hyphens, respace
from tallyroad.functions.text import empty_to_null
from tallyroad.models.quality import save_model_metrics
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.operators.rows import with_computed_once
from tallyroad.sources.schemas import create_small_dataframe
from tallyroad.sources.scratch import materialize, materialize_with_count
from tallyroad.sources.store import Snapshot, Store, Table

MODEL_NAME = "address_tagger"
ADDRESS_PARTS = ("province", "district", "road", "number", "unit", "note")
TAGGER = Table(MODEL_NAME, {"folder": "string"})
PROVINCE_NAMES = Table(
    "learned_province",
    {"province": "string", "official_province": "string", "votes": "bigint"},
)

_TEXT_KEY_COLUMNS = ("source", "customer_id", "row_id")
_CONTEXT_OFFSETS = {
    "two_before": -2,
    "before": -1,
    "shape": 0,
    "after": 1,
    "two_after": 2,
}
_FEATURES = ("place", *_CONTEXT_OFFSETS)


def split_words(addresses: DataFrame) -> DataFrame:
    """Tokenise ``addr`` into ``words`` and add their word ``shapes``.

    A shape keeps the last syllable of each Hangul run, which carries the meaning, and masks the
    rest: ``가람로31길`` becomes ``가로9길``. Many addresses share the same shapes, so
    training and inference process each distinct shape sequence only once.
    """
    shapes = col("repaired")
    for pattern, replacement in (
        ("[0-9]+", "9"),
        ("[A-Za-z]+", "a"),
        ("[가-힣]+([가-힣])", "가$1"),
    ):
        shapes = regexp_replace(shapes, pattern, replacement)
    cleaned = with_computed_once(addresses, repaired=clean_hyphens(respace("addr")))
    return cleaned.select(
        *addresses.columns,
        split("repaired", " ").alias("words"),
        shapes.alias("shapes"),
    )


def label_by_gazetteer(tokenised: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return addresses that match the gazetteer, with per-token ``labels`` and the ``official_province``."""
    neighbourhood = regexp_extract("road_addr", r"\(([^,)]+)", 1)
    place_names = (
        gazetteer.select(
            "province", "district", explode(array("road", neighbourhood)).alias("name")
        )
        .where(col("name") != "")
        .groupBy("district", "name")
        .agg(F.min("province").alias("official_province"))
    )
    # The district is the first or second token, depending on whether the address includes a province.
    anchors = tokenised.withColumn("anchor", explode(lit([0, 1]))).withColumns(
        {"district": get("words", "anchor"), "name": get("words", col("anchor") + 1)}
    )

    def label_token(token: Column, position: Column) -> Column:
        offset = position - col("anchor")
        is_numeric = token.rlike(r"\A[0-9]")
        in_numeric_run = (offset <= 3) | get("words", col("anchor") + 3).rlike(
            r"\A[0-9]"
        )
        return (
            when(offset < 2, offset + ADDRESS_PARTS.index("district"))
            .when(is_numeric & (offset == 2), ADDRESS_PARTS.index("number"))
            .when(
                is_numeric & (offset <= 4) & in_numeric_run, ADDRESS_PARTS.index("unit")
            )
            .otherwise(ADDRESS_PARTS.index("note"))
        )

    matched = lookup_join(anchors, place_names, ["district", "name"])
    return matched.select(
        *tokenised.columns,
        "official_province",
        transform("words", label_token).alias("labels"),
    )


def fit_tagger(labelled: DataFrame, store: Store) -> None:
    """Fit and save the token tagger and the mapping from raw to official province names."""
    training_data, row_count = materialize_with_count(
        _labelled_context_features(labelled)
    )
    model_path_rows = []
    if row_count:
        hasher = FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 12
        )
        estimator = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=1e-3, maxIter=20
        )
        model_path_rows.append((f"models/{MODEL_NAME}-{uuid4().hex}",))
        weighted = training_data.withColumn("weight", log1p("count"))
        Pipeline(stages=[hasher, estimator]).fit(weighted).save(
            f"{store.root}/{model_path_rows[0][0]}"
        )

    votes = (
        labelled.where(get("labels", 0) == ADDRESS_PARTS.index("province"))
        .groupBy(get("words", 0).alias("province"), "official_province")
        .agg(count("official_province").alias("votes"))
    )
    with store.release() as release:
        release.replace(
            TAGGER, create_small_dataframe(store.spark, model_path_rows, TAGGER.columns)
        )
        release.replace(
            PROVINCE_NAMES,
            first_per_key(votes, ["province"], [desc("votes"), "official_province"]),
        )


def tag_parts(tokenised: DataFrame, store: Store) -> DataFrame:
    """Return each address's parsed components, official province and minimum token ``confidence``."""
    snapshot = store.snapshot()
    tag_sequences = (
        _predict_tags(
            _context_features(tokenised.select("shapes").distinct()), snapshot, store
        )
        .groupBy("shapes")
        .agg(
            sort_array(collect_list(struct("at", "part")))["part"].alias("parts"),
            F.min("confidence").alias("confidence"),
        )
    )

    def extract_part(part: str) -> Column:
        tokens = F.filter(
            "words",
            lambda _, position: get("parts", position) == ADDRESS_PARTS.index(part),
        )
        return empty_to_null(array_join(tokens, " ")).alias(part)

    parsed = lookup_join(tokenised, materialize(tag_sequences), ["shapes"]).select(
        *_TEXT_KEY_COLUMNS, *map(extract_part, ADDRESS_PARTS), "confidence"
    )
    with_province = lookup_join(
        parsed, snapshot.read(PROVINCE_NAMES), ["province"], "left", costly=True
    )
    return with_province.select(
        *_TEXT_KEY_COLUMNS, *ADDRESS_PARTS, "official_province", "confidence"
    )


def validate_tagger(held_out: DataFrame, store: Store) -> None:
    """Compute and save token-level accuracy on held-out labelled addresses."""
    predictions = _predict_tags(
        _labelled_context_features(held_out), store.snapshot(), store
    )
    correct_count = F.sum(when(col("part") == col("label"), col("count")).otherwise(0))
    summary = predictions.agg(
        F.sum("count").alias("words"),
        (correct_count / F.sum("count")).alias("accuracy"),
    )
    save_model_metrics(store, MODEL_NAME, summary.first().asDict())


def compute_annotator_agreement(labels: DataFrame, store: Store) -> DataFrame:
    """For each ``part``, count the manually annotated ``texts`` and those where the tagger ``agreed``.

    The comparison ignores whitespace and Unicode form, which the tagger normalises but annotators preserve.
    """
    labels = labels.where(isnotnull("addr"))
    texts = labels.selectExpr(
        "'label' AS source",
        "CAST(NULL AS string) AS customer_id",
        "label_id AS row_id",
        "addr",
    )
    predictions = tag_parts(materialize(split_words(texts)), store)

    def normalise_text(column: str) -> Column:
        return replace(respace(column), lit(" "))

    label_pairs = (
        struct(
            lit(part).alias("part"),
            col(f"clerk.{part}").alias("marked"),
            col(f"own.{part}").alias("found"),
        )
        for part in (*ADDRESS_PARTS, "official_province")
    )
    joined = labels.alias("clerk").join(
        predictions.alias("own"), col("label_id") == col("row_id")
    )
    annotated = joined.select(inline(array(*label_pairs))).where(isnotnull("marked"))
    compared = annotated.select(
        "part", (normalise_text("marked") == normalise_text("found")).alias("same")
    )
    counts = compared.groupBy("part").agg(
        count(lit(1)).alias("texts"), count_if("same").alias("agreed")
    )
    return counts.withColumn("accuracy", col("agreed") / col("texts"))


def _context_features(df: DataFrame) -> DataFrame:
    """Return one row per token, with its position (capped at 6) and the shapes in its context window."""
    context = {
        name: coalesce(get("listed", col("at") + offset), lit(" "))
        for name, offset in _CONTEXT_OFFSETS.items()
    }
    tokens = df.withColumn("listed", split("shapes", " ")).select(
        "*", posexplode("listed").alias("at", "shape")
    )
    return tokens.withColumns({"place": least("at", lit(6)).cast("string"), **context})


def _labelled_context_features(labelled: DataFrame) -> DataFrame:
    tokens = _context_features(labelled.groupBy("shapes", "labels").count())
    label = get("labels", "at").cast("double").alias("label")
    return tokens.groupBy(*_FEATURES, label).agg(F.sum("count").alias("count"))


def _predict_tags(features: DataFrame, snapshot: Snapshot, store: Store) -> DataFrame:
    """Add ``part`` and ``confidence``. Without a trained model, tag every token as a note with zero confidence."""
    model_row = snapshot.read(TAGGER).first()
    if model_row is None:
        return features.withColumns(
            {"part": lit(ADDRESS_PARTS.index("note")), "confidence": lit(0.0)}
        )
    tagged = PipelineModel.load(f"{store.root}/{model_row.folder}").transform(features)
    return tagged.withColumns(
        {
            "part": col("prediction"),
            "confidence": array_max(vector_to_array("probability")),
        }
    )
