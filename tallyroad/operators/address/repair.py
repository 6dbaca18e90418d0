"""Fallback matching for addresses that exact matching skips or fails to resolve."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    explode,
    least,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
)

from tallyroad.functions import address
from tallyroad.functions.text import edit_patterns
from tallyroad.operators.address.gazetteer import (
    get_best_building_per_key,
    get_building_codes,
    get_buildings_with_key,
    building_sort_order,
)
from tallyroad.operators.address.typed import (
    BOOK,
    DELIVERY,
    STREET,
    count_addresses_per_key,
    get_all_eligible_addresses,
)
from tallyroad.operators.components import connected_components
from tallyroad.operators.joins import lookup_join, with_merge_join_hint
from tallyroad.operators.ordered import as_of_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.operators.rows import with_computed_once
from tallyroad.operators.similarity import find_most_similar
from tallyroad.sources.scratch import materialize

UNRESOLVED = "unresolved"


def _filter_unmatched_keys(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    # An anti join would be pushed below the aggregation that produced the keys, shuffling a hot key's raw rows.
    official_keys = (
        get_buildings_with_key(gazetteer)
        .select("lookup_key", lit(True).alias("official"))
        .distinct()
    )
    return (
        keys.join(with_merge_join_hint(official_keys), "lookup_key", "left")
        .where(col("official").isNull())
        .drop("official")
    )


def find_unmatched_roads(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the distinct keys that have a road but match no building, split into province, road and number."""
    with_road = addresses.where(col("road_part").isNotNull())
    return _filter_unmatched_keys(
        count_addresses_per_key(with_road, "province", "road_part"), gazetteer
    ).select(
        "lookup_key",
        "addresses",
        "province",
        address.extract_road_name("road_part").alias("road"),
        address.extract_building_number("road_part").alias("number"),
    )


def match_with_normalized_spacing(book: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the saved addresses that match a building under a new key once their spacing is normalized."""

    def get_key_if_eligible(column: str) -> Column:
        return when(address.is_road_address(column), address.lookup_key(column))

    repaired = with_computed_once(
        book.where(BOOK.is_active), repaired=address.respace(BOOK.text)
    )
    changed = repaired.where(col("repaired") != col(BOOK.text))
    with_keys = with_computed_once(
        changed,
        old_key=get_key_if_eligible(BOOK.text),
        new_key=get_key_if_eligible("repaired"),
    )
    changed_keys = with_keys.select(*BOOK.keys, "old_key", "new_key").where(
        ~equal_null("old_key", "new_key")
    )
    new_codes = get_building_codes(gazetteer, "new_key", "new_code")
    matched = lookup_join(changed_keys, new_codes, ["new_key"], costly=True, grows=True)
    old_codes = get_building_codes(gazetteer, "old_key", "old_code")
    with_old_codes = lookup_join(
        matched, old_codes, ["old_key"], "left", costly=True, grows=True
    )
    return with_old_codes.select(
        *BOOK.keys, "old_key", "new_key", "old_code", "new_code"
    )


def suggest_single_edit_matches(
    addresses: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """For each unmatched key, suggest all buildings with the same province and number on a road one edit away."""
    pattern = explode(edit_patterns("road")).alias("pattern")
    unmatched_patterns = materialize(
        find_unmatched_roads(addresses, gazetteer).select("*", pattern).drop("road")
    )
    official_patterns = get_best_building_per_key(gazetteer).select(
        col("lookup_key").alias("suggested_key"),
        "building_code",
        "province",
        address.format_building_number("main_no", "sub_no").alias("number"),
        pattern,
    )
    suggestions = lookup_join(
        unmatched_patterns,
        materialize(official_patterns),
        ["pattern", "number", "province"],
        grows=True,
    )
    return suggestions.select(
        "lookup_key", "suggested_key", "building_code", "addresses"
    ).distinct()


def province_alias_suggestions(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each unrecognized province name, suggest the official province that would match the most addresses.

    An address counts as a vote if its road and number exist in exactly one province, and a suggestion
    needs a strict majority. Rows whose ``kind`` is ``province`` extend the alias list; ``district`` rows
    come from addresses that omit the province and start with a district.
    """
    buildings = get_buildings_with_key(gazetteer)
    unambiguous_provinces = (
        buildings.groupBy(
            "road", address.format_building_number("main_no", "sub_no").alias("number")
        )
        .agg(F.min("province").alias("suggested"), F.max("province").alias("last"))
        .where(col("suggested") == col("last"))
    )
    votes = (
        lookup_join(
            find_unmatched_roads(addresses, gazetteer),
            unambiguous_provinces,
            ["road", "number"],
            costly=True,
            grows=True,
        )
        .groupBy("province", "suggested")
        .agg(F.sum("addresses").alias("votes"))
    )
    districts = gazetteer.select(
        explode(split("district", " ")).alias("typed_province")
    ).distinct()
    return (
        votes.where(col("province") != "")
        .join(buildings.select("province").distinct(), "province", "left_anti")
        .groupBy(col("province").alias("typed_province"))
        .agg(
            F.min(struct(-col("votes"), "suggested"))["suggested"].alias(
                "official_province"
            ),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("all_votes"),
        )
        .where(2 * col("votes") > col("all_votes"))
        .join(districts.withColumn("kind", lit("district")), "typed_province", "left")
        .fillna({"kind": "province"})
    )


def match_nearest_building_number(
    addresses: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Match each unmatched key to the nearest building number on the same road, preferring the lower on ties."""
    road_keys = ["province", "road"]
    unmatched = find_unmatched_roads(addresses, gazetteer).select(
        "lookup_key",
        *road_keys,
        address.parse_main_number(substring_index("number", "-", 1)).alias("main")
    )
    with_main_number = gazetteer.withColumn(
        "main", address.parse_main_number("main_no")
    )
    buildings = first_per_key(
        with_main_number.dropna(subset=[*road_keys, "main", "zip_code"]),
        [*road_keys, "main"],
        [building_sort_order()],
    )
    with_neighbors = as_of_join(
        unmatched.dropna(subset=["main"]),
        buildings.select(*road_keys, "main", "building_code", "zip_code"),
        road_keys,
        position="main",
        probe_id="lookup_key",
    )

    def build_candidate(side: str) -> Column:
        building = col(side)
        distance = F.abs(building["main"] - col("main"))
        return when(
            building.isNotNull(),
            struct(distance.alias("distance"), building.alias("house")),
        )

    return (
        with_neighbors.withColumn(
            "nearest", least(build_candidate("before"), build_candidate("after"))
        )
        .where(col("nearest").isNotNull())
        .select(
            "lookup_key",
            "nearest.house.building_code",
            "nearest.house.zip_code",
            "nearest.distance",
        )
    )


def find_similar_buildings(
    addresses: DataFrame, gazetteer: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match each unmatched key to the most similar building key, allowing typos anywhere in the key."""
    unmatched_keys = _filter_unmatched_keys(
        addresses.select("lookup_key").distinct(), gazetteer
    )
    official_keys = get_buildings_with_key(gazetteer).select("lookup_key").distinct()
    return find_most_similar(unmatched_keys, official_keys, threshold).toDF(
        "lookup_key", "suggested_key", "similarity"
    )


def convert_lot_addresses(
    book: DataFrame, delivery: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Map saved lot-number addresses to the building most often paired with that lot in delivery rows.

    A delivery row with a lot in one column and a matching road address in the other counts as one vote.
    """
    with_lot_key = with_computed_once(
        delivery.where(STREET.is_eligible), lot_key=address.lot_key(DELIVERY.text)
    )
    with_both_keys = with_computed_once(
        with_lot_key.dropna(subset=["lot_key"]),
        lookup_key=address.lookup_key(STREET.text),
    )
    votes = count_addresses_per_key(with_both_keys, "lot_key").withColumnRenamed(
        "addresses", "votes"
    )
    codes = get_building_codes(gazetteer, "lookup_key", "building_code")
    top_building_per_lot = (
        lookup_join(votes, codes, ["lookup_key"], costly=True, grows=True)
        .groupBy("lot_key")
        .agg(
            F.min(struct(-col("votes"), "building_code"))["building_code"].alias(
                "building_code"
            ),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("all_votes"),
        )
    )
    non_road_addresses = book.where(
        BOOK.is_active & ~address.is_road_address(BOOK.text)
    )
    lots = (
        with_computed_once(non_road_addresses, lot_key=address.lot_key(BOOK.text))
        .select(*BOOK.keys, "lot_key")
        .dropna()
    )
    converted = lookup_join(
        lots,
        materialize(top_building_per_lot),
        ["lot_key"],
        "left",
        costly=True,
        grows=True,
    )
    with_vote_counts = converted.fillna(0, ["votes", "all_votes"])
    return with_vote_counts.select(
        *BOOK.keys, "lot_key", "building_code", "votes", "all_votes"
    )


def repair_addresses(
    book: DataFrame, delivery: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return each active saved address with the first ``method`` that matches a building, or ``unresolved``.

    Spacing normalization takes priority over an exact match, which may have truncated a side street name.
    The remaining repairs are ranked safest first, and repairs are never combined.
    """
    addresses = materialize(
        get_all_eligible_addresses(book, delivery).select(
            "source", "row_id", "province", "road_part", "lookup_key"
        )
    )
    book_addresses = addresses.where(col("source") == BOOK.name).withColumnRenamed(
        "row_id", "address_id"
    )
    codes = materialize(get_building_codes(gazetteer, "lookup_key", "building_code"))

    aliases = province_alias_suggestions(addresses, gazetteer).withColumnRenamed(
        "typed_province", "province"
    )
    province_corrected = lookup_join(book_addresses, materialize(aliases), ["province"])
    province_corrected = province_corrected.select(
        "address_id",
        concat("official_province", lit(" "), "road_part").alias("lookup_key"),
    )
    typo_matches = suggest_single_edit_matches(addresses, gazetteer).groupBy(
        "lookup_key"
    )
    typo_matches = typo_matches.agg(
        count(lit(1)).alias("choices"), F.min("building_code").alias("building_code")
    )
    matches_by_method = {
        "respaced": match_with_normalized_spacing(book, gazetteer).withColumnRenamed(
            "new_code", "building_code"
        ),
        "exact": lookup_join(book_addresses, codes, ["lookup_key"], grows=True),
        "province": lookup_join(
            province_corrected, codes, ["lookup_key"], costly=True, grows=True
        ),
        "road": lookup_join(
            book_addresses,
            materialize(typo_matches.where(col("choices") == 1)),
            ["lookup_key"],
            grows=True,
        ),
        "lot": convert_lot_addresses(book, delivery, gazetteer).where(
            2 * col("votes") > col("all_votes")
        ),
    }
    ranked_matches = (
        matches.select(
            "address_id",
            "building_code",
            lit(method).alias("method"),
            lit(rank).alias("rank"),
        )
        for rank, (method, matches) in enumerate(matches_by_method.items())
    )
    best_matches = first_per_key(
        reduce(DataFrame.unionByName, ranked_matches), BOOK.keys, ["rank"]
    ).drop("rank")
    buildings = gazetteer.select("building_code", "road_addr", "zip_code")
    enriched = lookup_join(
        best_matches, buildings, ["building_code"], costly=True, grows=True
    )
    active_addresses = book.where(BOOK.is_active).select("address_id", "addr")
    return active_addresses.join(
        with_merge_join_hint(enriched), "address_id", "left"
    ).fillna({"method": UNRESOLVED})


def cluster_road_spellings(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cluster raw road names with their misspellings and pick a canonical name, ``usual_road``, per cluster.

    Two names in a province are connected if they are one edit apart, have the same digits, and are
    not both official. The canonical name is chosen by official status first, then by frequency.
    """
    road_keys = ["province", "road"]
    official_roads = gazetteer.select(*road_keys, lit(True).alias("known")).distinct()
    spellings = materialize(
        addresses.where(col("road_part").isNotNull())
        .groupBy("province", address.extract_road_name("road_part").alias("road"))
        .agg(count(lit(1)).alias("uses"))
        .join(with_merge_join_hint(official_roads), road_keys, "left")
        .fillna({"known": False})
        .withColumn("node", concat_ws(" ", *road_keys))
    )
    clustered = spellings.join(
        with_merge_join_hint(connected_components(_build_spelling_edges(spellings))),
        "node",
        "left",
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    summary = clustered.groupBy("component").agg(
        F.min(struct(~col("known"), -col("uses"), "road"))["road"].alias("usual_road"),
        count(lit(1)).alias("spellings"),
    )
    with_canonical_name = lookup_join(
        clustered, materialize(summary), ["component"], costly=True, grows=True
    )
    return with_canonical_name.select(
        *road_keys, "uses", "known", "usual_road", "spellings"
    )


def _build_spelling_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that give the same components as all matching pairs, without enumerating the pairs.

    Spellings that share an edit pattern are all one edit apart, so each is adjacent to every unofficial
    spelling in that bucket. One unofficial hub per pattern therefore connects them all. Most patterns
    belong to a single spelling and need no hub.
    """
    blocking_keys = ["province", "digits", "pattern"]
    patterns = spellings.select(
        "node",
        "known",
        "province",
        regexp_replace("road", "[^0-9]", "").alias("digits"),
        explode(edit_patterns("road")).alias("pattern"),
    )
    hubs = (
        patterns.groupBy(*blocking_keys)
        .agg(
            F.min(when(~col("known"), col("node"))).alias("hub"),
            count(lit(1)).alias("sharing"),
        )
        .where(col("hub").isNotNull() & (col("sharing") > 1))
        .drop("sharing")
    )
    return (
        lookup_join(patterns, materialize(hubs), blocking_keys)
        .select("node", "hub")
        .toDF("a", "b")
    )
