"""Expressions that normalise Korean addresses into lookup keys.

A road address consists of province, district, road, building number and optional block and unit. Its key keeps
province, road and number, so ``서울 중구 가람로 12 - 3 101호`` becomes ``서울특별시 가람로 12-3``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    str_to_map,
    substring_index,
    trim,
    try_element_at,
    when,
)

from tallyroad.functions.text import WHITE_SPACE, as_column, first_match, nfkc, strip

# Maps province abbreviations entered by customers to their official names.
PROVINCE_ALIASES = {
    "서울": "서울특별시",
    "부산": "부산광역시",
    "대구": "대구광역시",
    "인천": "인천광역시",
    "광주": "광주광역시",
    "대전": "대전광역시",
    "울산": "울산광역시",
    "경기": "경기도",
    "강원": "강원도",
    "충북": "충청북도",
    "충남": "충청남도",
    "전북": "전라북도",
    "전남": "전라남도",
    "경북": "경상북도",
    "경남": "경상남도",
    "제주": "제주도",
}

# Patterns to detect a road address and to extract its road name and building number. The pipe in the
# second pattern is a literal character; stored keys depend on it.
ROAD_ADDRESS_PATTERN = r"[길로] [0-9]"
ROAD_PART_PATTERN = r"[가-힣0-9]+[로|길] [\p{Nd}-]+"

# Patterns for a lot-number address (district, neighbourhood, lot) and for block and unit numbers.
LOT_PATTERN = r"[가-힣]+[시군구] [가-힣]+[동리] [0-9]+(-[0-9]+)?"
UNIT_PATTERN = r"([0-9]+동 )?[0-9]+호"


def _extract_anchored_match(
    char_class: str, text: Column | str, pattern: str
) -> Column:
    """Extract the first match of a pattern that starts with one or more ``char_class`` characters.

    The match always starts at the beginning of a run of those characters. Anchoring it there with a
    negative lookbehind keeps the search linear on long text.
    """
    return first_match(text, f"(?<!{char_class}){pattern}")


def is_road_address(text: Column | str) -> Column:
    """Check whether the raw text contains a road name followed by one space and a digit."""
    return as_column(text).rlike(ROAD_ADDRESS_PATTERN)


def clean_hyphens(text: Column | str) -> Column:
    """Remove one space before and one space after each hyphen."""
    left_cleaned = replace(as_column(text), lit(" -"), lit("-"))
    return replace(left_cleaned, lit("- "), lit("-"))


def road_part(cleaned: Column | str) -> Column:
    """Extract the first road name and building number, or null if there is no match."""
    return _extract_anchored_match("[가-힣0-9]", cleaned, ROAD_PART_PATTERN)


def extract_road_name(road_and_number: Column | str) -> Column:
    """Extract the road name from a :func:`road_part` result."""
    return substring_index(road_and_number, " ", 1)


def extract_building_number(road_and_number: Column | str) -> Column:
    """Extract the building number, including any sub-number, from a :func:`road_part` result."""
    return substring_index(road_and_number, " ", -1)


def parse_main_number(number: Column | str) -> Column:
    """Parse one to nine ASCII digits as an integer; return null for any other text."""
    return first_match(number, r"\A[0-9]{1,9}\z").cast("long")


def province(
    cleaned: Column | str, aliases: Mapping[str, str] = PROVINCE_ALIASES
) -> Column:
    """Extract the text before the first space and expand province abbreviations. The result may be empty."""
    raw_name = strip(substring_index(cleaned, " ", 1))
    if not aliases:
        return raw_name
    alias_entries = "\n".join(f"{alias} {name}" for alias, name in aliases.items())
    return coalesce(
        try_element_at(str_to_map(lit(alias_entries), lit("\n"), lit(" ")), raw_name),
        raw_name,
    )


def build_lookup_key(
    province_name: Column | str, road_and_number: Column | str, cleaned: Column | str
) -> Column:
    """Concatenate province and road part into a key, falling back to the cleaned text if there is no road part."""
    return coalesce(concat(province_name, lit(" "), road_and_number), cleaned)


def lookup_key(
    text: Column | str, aliases: Mapping[str, str] = PROVINCE_ALIASES
) -> Column:
    """Build the lookup key for a raw address."""
    cleaned = clean_hyphens(text)
    return build_lookup_key(province(cleaned, aliases), road_part(cleaned), cleaned)


def format_building_number(main_no: Column | str, sub_no: Column | str) -> Column:
    """Format an official building number, omitting the sub-number only when it is exactly ``0``."""
    sub_no = as_column(sub_no)
    return when(sub_no == "0", as_column(main_no)).otherwise(
        concat(main_no, lit("-"), sub_no)
    )


def building_key(
    province_name: Column | str = "province",
    road: Column | str = "road",
    main_no: Column | str = "main_no",
    sub_no: Column | str = "sub_no",
) -> Column:
    """Build an official record's key in :func:`lookup_key` format; return null if any component is null."""
    return concat(
        province_name, lit(" "), road, lit(" "), format_building_number(main_no, sub_no)
    )


def lot_key(text: Column | str) -> Column:
    """Extract the district, neighbourhood and lot from a lot-number address, or null if there is no match."""
    return _extract_anchored_match("[가-힣]", text, LOT_PATTERN)


def unit(text: Column | str) -> Column:
    """Extract the unit number with its optional block, or null if there is no match."""
    return _extract_anchored_match("[0-9]", text, UNIT_PATTERN)


def respace(text: Column | str) -> Column:
    """Normalise Unicode form and spacing, so that ``가람로 31길12`` becomes ``가람로31길 12``."""
    normalized = trim(regexp_replace(nfkc(text), f"{WHITE_SPACE}+", " "))
    side_streets_joined = regexp_replace(normalized, "로 ([0-9]+번?길)", "로$1")
    return regexp_replace(side_streets_joined, "([로길])([0-9]++)(?![번길])", "$1 $2")
