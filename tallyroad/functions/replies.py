"""Request building and response parsing for the address search service."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    transform,
    when,
)

from tallyroad.functions.address import building_key
from tallyroad.functions.text import as_column, form_encode

# Search query string: first page, 100 candidates, JSON. The URL-encoded keyword is appended.
REQUEST_PREFIX = "currentPage=1&countPerPage=100&resultType=json&keyword="

# Maps candidate column names to the API's field names.
CANDIDATE_FIELDS = {
    "province": "siNm",
    "district": "sggNm",
    "road": "rn",
    "main_no": "buldMnnm",
    "sub_no": "buldSlno",
    "road_addr": "roadAddr",
    "building_code": "bdMgtSn",
    "zip_code": "zipNo",
}

_API_CANDIDATE_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in CANDIDATE_FIELDS.values()) + ">"
)
_CANDIDATE_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in CANDIDATE_FIELDS) + ">"
)
_RESULTS_SCHEMA_TEMPLATE = "struct<common: struct<totalCount: string, errorCode: string>, juso: array<{element}>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The name is random so that a response body cannot spoof an envelope field.
_END_SENTINEL = f"seal_{uuid4().hex}"

# Patterns for a numeric field the parser would reformat, and for any JSON number with its preceding text.
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?=\s*+[,\]}])"
_NEXT_NUMBER_PATTERN = (
    rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER_PATTERN})"""
)


def build_search_query(lookup_key: Column | str) -> Column:
    """Build the search query string for a lookup key, without the host or access key."""
    return concat(lit(REQUEST_PREFIX), form_encode(lookup_key))


def parse_body(body: Column | str, element: str = _API_CANDIDATE_SCHEMA) -> Column:
    """Parse a response body for :func:`extract_results`.

    ``from_json`` returns partial results for truncated JSON and ignores trailing text. To detect both,
    the body is wrapped in an array and followed by a sentinel, which is the second element only if the
    body is exactly one JSON document.
    """
    envelope = concat(
        lit(f'{{"{_END_SENTINEL}":['),
        _quote_json_numbers(body),
        lit(f',{{"{_END_SENTINEL}":true}}]}}'),
    )
    schema = f"{_END_SENTINEL} array<struct<results: {_RESULTS_SCHEMA_TEMPLATE.format(element=element)}, {_END_SENTINEL}: boolean>>"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_results(parsed: Column) -> Column:
    """Extract the results from a parsed body; return null unless it was exactly one valid JSON document."""
    documents = parsed[_END_SENTINEL]
    return when(get(documents, 1)[_END_SENTINEL], get(documents, 0)["results"])


def _quote_json_numbers(body: Column | str) -> Column:
    """Quote a body's numbers if the parser would reformat any, such as ``1.50`` to ``1.5`` or ``-0`` to ``0``."""
    body = as_column(body)
    return when(
        body.rlike(_LOSSY_NUMBER_PATTERN),
        regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(body)


def extract_candidates(results: Column, body: Column | str) -> Column:
    """Extract the candidates with fields renamed to our column names; return null if there is no candidate array.

    A single non-object element makes the whole typed array null. Only in that case is the body reparsed
    element by element, which preserves the other elements and their positions.
    """
    fallback_candidates = transform(
        parse_body(body, element="variant")[_END_SENTINEL][0]["results"]["juso"],
        lambda element: from_json(
            to_json(element), _API_CANDIDATE_SCHEMA, _STRICT_JSON_OPTIONS
        ),
    )
    return when(
        results.isNotNull(), coalesce(results["juso"], fallback_candidates)
    ).cast(f"array<{_CANDIDATE_SCHEMA}>")


def candidate_key(candidate: Column) -> Column:
    """Build a candidate's match key; return null if any key field is null."""
    return building_key(
        candidate["province"],
        candidate["road"],
        candidate["main_no"],
        candidate["sub_no"],
    )
