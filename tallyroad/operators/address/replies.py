"""Parse and classify logged responses from the address search service.

Large column expressions are cached because building one takes hundreds of JVM calls.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    exists,
    explode,
    get,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from tallyroad.functions.address import building_key
from tallyroad.functions.money import null_to_zero
from tallyroad.functions.replies import (
    candidate_key,
    extract_candidates,
    parse_body,
    extract_results,
    build_search_query,
)
from tallyroad.functions.text import empty_to_null
from tallyroad.operators.address.typed import count_addresses_per_key
from tallyroad.operators.joins import lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.operators.rows import with_computed_once
from tallyroad.sources.scratch import materialize

MATCHED = "matched"
NO_RESULT = "no_result"
NO_EXACT_MATCH = "no_exact_match"
ERROR = "error"
NOT_REQUESTED = "unasked"

MATCH_COLUMNS = ("road_addr", "building_code", "zip_code")


@cache
def is_decided() -> Column:
    """Check whether the outcome is a definitive match or miss, rather than an error or a missing response."""
    return col("outcome").isin(MATCHED, NO_RESULT, NO_EXACT_MATCH)


def is_usable() -> Column:
    """Check whether a classified response is valid: neither an error nor a refused request reported as a miss."""
    return is_decided() & ~col("refused")


@cache
def _extract_body_fields() -> dict[str, Column]:
    results = extract_results(col("_parsed"))
    total_count = results["common"]["totalCount"]
    return {
        "total_count": when(total_count.rlike(r"\A[0-9]+\z"), total_count),
        "error_code": results["common"]["errorCode"],
        "candidates": extract_candidates(results, "body"),
    }


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into ``total_count`` (a digit string), ``error_code`` and a ``candidates`` array.

    Each column is null if the field is missing or the body is invalid JSON. Malformed bodies never fail the job.
    """
    return (
        with_computed_once(responses, _parsed=parse_body("body"))
        .withColumns(_extract_body_fields())
        .drop("_parsed")
    )


def explode_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per candidate building, with its ``candidate_key`` and zero-based ``pos`` in the response."""
    # With a non-outer explode, Spark would filter out empty arrays first, evaluating each array twice.
    exploded = parse_responses(responses).select(
        "response_id",
        "fetched_at",
        posexplode_outer("candidates").alias("pos", "candidate"),
    )
    flattened = exploded.where(col("pos").isNotNull()).select(
        "response_id", "fetched_at", "pos", "candidate.*"
    )
    return flattened.withColumn("candidate_key", building_key())


@cache
def _first_decisive_position() -> Column:
    decisive_flags = transform(
        "candidates",
        lambda candidate: coalesce(
            candidate_key(candidate) == col("lookup_key"), lit(True)
        ),
    )
    return (array_position(decisive_flags, True) - 1).cast("int")


def with_first_decisive_candidate(parsed: DataFrame) -> DataFrame:
    """Add the first candidate that matches the lookup key or is too incomplete to have a key, and its ``pos``.

    An incomplete candidate also stops the search because it may have been the correct building.
    ``pos`` is -1 if no candidate qualifies, and null if ``candidates`` is null.
    """
    return with_computed_once(parsed, pos=_first_decisive_position()).withColumn(
        "deciding", get("candidates", "pos")
    )


def get_first_exact_candidates(responses: DataFrame) -> DataFrame:
    """Return each response's first exact match, flagged as ``blocked`` if an incomplete candidate precedes it."""
    with_keys = with_computed_once(
        parse_responses(responses), keys=transform("candidates", candidate_key)
    )
    pos = (array_position("keys", col("lookup_key")) - 1).cast("int")
    exact_match = get("candidates", "pos")
    return (
        with_keys.withColumn("pos", pos)
        .where(col("pos") >= 0)
        .select(
            "response_id",
            "lookup_key",
            "pos",
            *(exact_match[name].alias(name) for name in ("road_addr", "building_code")),
            exists(F.slice("keys", 1, col("pos")), isnull).alias("blocked"),
        )
    )


@cache
def _outcome_columns() -> list[Column]:
    total_count = col("total_count")
    pos = col("pos")
    candidate = col("deciding")
    outcome = (
        when(total_count.isNull(), ERROR)
        .when(total_count.rlike(r"\A0+\z"), NO_RESULT)
        .when(pos < 0, NO_EXACT_MATCH)
        .when(candidate_key(candidate).isNull(), ERROR)
        .otherwise(MATCHED)
    )
    return [
        outcome.alias("outcome"),
        *(
            when(outcome == MATCHED, empty_to_null(candidate[name])).alias(name)
            for name in MATCH_COLUMNS
        ),
        coalesce(col("error_code") != "0", lit(False)).alias("refused"),
    ]


def classify(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, the matched building, and whether the service ``refused`` the request.

    A refused request that reports a count of zero is classified as ``no_result``; use ``refused`` to identify it.
    """
    return with_first_decisive_candidate(parse_responses(responses)).select(
        *responses.columns, *_outcome_columns()
    )


def reply_per_key(responses: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the latest response for each lookup key, or the earliest if ``earliest`` is set."""
    direction = asc if earliest else desc
    return first_per_key(
        responses, ["lookup_key"], [direction("fetched_at"), direction("response_id")]
    )


def outcomes(responses: DataFrame) -> DataFrame:
    """Return the lookup key, outcome and matched building for each response."""
    return classify(responses).select("lookup_key", "outcome", *MATCH_COLUMNS)


def get_lookup_outcomes(responses: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the outcome and matched building from each lookup key's latest or earliest response.

    Responses are deduplicated first because parsing a body costs far more than shuffling it.
    """
    return outcomes(reply_per_key(responses, earliest))


def build_search_requests(addresses: DataFrame) -> DataFrame:
    """Build one ``request`` per distinct lookup key, with the number of addresses that share the key."""
    return count_addresses_per_key(addresses).withColumn(
        "request", build_search_query("lookup_key")
    )


def mark_answered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Flag each request as ``answered`` if its key has any logged response, successful or not."""
    answered_keys = responses.select(
        "lookup_key", lit(True).alias("answered")
    ).distinct()
    return requests.join(answered_keys, "lookup_key", "left").fillna(
        {"answered": False}
    )


def compact(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by key, keeping the latest ``usable`` one, or the latest overall if none is usable.

    Errors and refused requests are not usable, so an outage never evicts a valid response from the cache.
    """
    usable = is_usable().alias("usable")
    per_key = (
        classify(responses)
        .groupBy("lookup_key")
        .agg(
            F.max(struct(usable, "fetched_at", "response_id", "body")).alias("kept"),
            (count(lit(1)) - 1).alias("dropped"),
        )
    )
    return per_key.select(
        "lookup_key",
        "kept.response_id",
        "kept.fetched_at",
        "kept.body",
        "kept.usable",
        "dropped",
    )


def compute_service_health(responses: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Count daily responses, errors and refusals reported as misses, with a rolling rate of both failure types."""
    daily = (
        classify(responses)
        .groupBy(col("fetched_at").cast("date").alias("day"))
        .agg(
            count(lit(1)).alias("responses"),
            count_distinct("lookup_key").alias("lookup_keys"),
            count_if(col("outcome") == ERROR).alias("errors"),
            count_if((col("outcome") == NO_RESULT) & col("refused")).alias(
                "false_misses"
            ),
        )
    )
    count_columns = ["responses", "lookup_keys", "errors", "false_misses"]
    return (
        daily.withColumn("lag", explode(sequence(lit(0), lit(trailing_days - 1))))
        .groupBy(date_add("day", "lag").alias("fetch_day"))
        .agg(
            *(
                F.max(when(col("lag") == 0, col(name))).alias(name)
                for name in count_columns
            ),
            (F.sum(col("errors") + col("false_misses")) / F.sum("responses")).alias(
                "week_failure_rate"
            ),
        )
        .where(col("responses").isNotNull())
    )


def retry_until_decided(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Simulate retries for each address by replaying its key's responses in order until one is not an error.

    Addresses with the same key get the same result, so no loop is needed: ``attempts`` counts the errors
    before the key's first definitive response, plus that response.
    """
    attempt_order = struct("fetched_at", "response_id").alias("turn")
    classified = materialize(
        classify(responses).select(
            "lookup_key", attempt_order, "outcome", "building_code"
        )
    )
    first_decided = first_per_key(
        classified.where(is_decided()), ["lookup_key"], ["turn"]
    )
    attempts = lookup_join(
        classified.select("lookup_key", "turn"),
        first_decided.withColumnRenamed("turn", "last"),
        ["lookup_key"],
        "left",
    )
    per_key = (
        attempts.where(col("last").isNull() | (col("turn") <= col("last")))
        .groupBy(
            "lookup_key",
            coalesce("outcome", lit(ERROR)).alias("outcome"),
            "building_code",
        )
        .agg(count(lit(1)).cast("int").alias("attempts"))
    )
    return lookup_join(
        addresses, materialize(per_key), ["lookup_key"], "left"
    ).withColumns(
        {
            "attempts": null_to_zero("attempts"),
            "outcome": coalesce("outcome", lit(NOT_REQUESTED)),
        }
    )
