"""Test the two address repair queries that have no SQL equivalent against brute-force Python implementations."""

import unicodedata

import pytest
import regex

from tallyroad.functions.address import (
    PROVINCE_ALIASES,
    ROAD_ADDRESS_PATTERN,
    ROAD_PART_PATTERN,
)
from tallyroad.plans.address_repair import respaced_road_match, similar_address_match
from tallyroad.plans.gazetteer import BEST_BUILDINGS_SQL, MATCHED_ADDRESSES_SQL
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def get_best_building_codes(data_dir):
    return dict(
        run_sql(
            data_dir, f"SELECT lookup_key, building_code FROM ({BEST_BUILDINGS_SQL})"
        )[1]
    )


def get_key_if_eligible(text):
    if not regex.search(ROAD_ADDRESS_PATTERN, text):
        return None
    cleaned = regex.sub("- ", "-", regex.sub(" -", "-", text))
    province = cleaned.partition(" ")[0].strip()
    road_match = regex.search(ROAD_PART_PATTERN, cleaned)
    return (
        f"{PROVINCE_ALIASES.get(province, province)} {road_match[0]}"
        if road_match
        else cleaned
    )


def repaired(text):
    normalized = " ".join(unicodedata.normalize("NFKC", text).split())
    joined = regex.sub(
        "로 [0-9]+번?길", lambda match: match[0].replace(" ", ""), normalized
    )
    return regex.sub("(?<=[로길])(?=[0-9]+(?![0-9번길]))", " ", joined)


def test_respaced_road_match_equals_brute_force(spark, data_dir):
    codes = get_best_building_codes(data_dir)
    _, book_rows = run_sql(
        data_dir,
        "SELECT address_id, addr FROM address_book WHERE in_use = 'Y' AND addr IS NOT NULL",
    )
    address_keys = (
        (address_id, get_key_if_eligible(text), get_key_if_eligible(repaired(text)))
        for address_id, text in book_rows
    )
    expected = [
        (address_id, old, new, codes.get(old), codes[new])
        for address_id, old, new in address_keys
        if new in codes and old != new
    ]
    assert expected
    assert to_multiset(respaced_road_match(spark, data_dir)) == to_multiset(expected)


def test_suggests_most_similar_building_for_unmatched_keys(spark, data_dir):
    _, unmatched = run_sql(
        data_dir,
        f"SELECT DISTINCT lookup_key FROM ({MATCHED_ADDRESSES_SQL}) WHERE building_code IS NULL",
    )
    gazetteer_keys = list(get_best_building_codes(data_dir))
    normalized_keys = {
        key: key.replace(" ", "")
        for key in [*gazetteer_keys, *(key for (key,) in unmatched)]
    }
    bigrams = {key: set(zip(text, text[1:])) for key, text in normalized_keys.items()}

    def jaccard_similarity(a, b):
        return len(bigrams[a] & bigrams[b]) / len(bigrams[a] | bigrams[b])

    best_scores = [
        (key, max(jaccard_similarity(key, other) for other in gazetteer_keys))
        for (key,) in unmatched
    ]
    matches = similar_address_match(spark, data_dir).collect()
    assert matches
    assert to_multiset(
        (row.lookup_key, row.similarity) for row in matches
    ) == to_multiset(pair for pair in best_scores if pair[1] >= 0.7)
    assert all(
        row.similarity == jaccard_similarity(row.lookup_key, row.suggested_key)
        for row in matches
    )
