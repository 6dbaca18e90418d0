"""General string expressions for blank handling, encoding and similarity join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    java_method,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    sequence,
    shiftleft,
    split,
    substr,
    transform,
    url_encode,
    when,
    zip_with,
)

WHITE_SPACE = r"\p{IsWhite_Space}"
_CODE_POINT_BITS = 21


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def has_code(code: Column | str) -> Column:
    """Return true unless the code is null, empty or all ASCII spaces. The result is never null."""
    code = as_column(code)
    return code.isNotNull() & (rtrim(code) != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of a regular expression, or null if there is none."""
    return regexp_substr(as_column(text), lit(pattern))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and full-width spaces."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def form_encode(text: Column | str) -> Column:
    """URL-encode text for a query string, leaving only ASCII letters, digits and ``_.-~`` unchanged."""
    # Spark's encoder keeps "*" and escapes "~"; RFC 3986 specifies the opposite.
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalisation in the JVM, using the ICU library bundled with Spark.

    Text containing only ASCII and precomposed Hangul is already normalised and skips the call.
    """
    text = as_column(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(text.rlike(r"[^\x00-\x7F가-힣]"), normalized).otherwise(text)


def bigrams(text: Column | str) -> Column:
    """Return the distinct code point bigrams, each packed into a long. ASCII spaces are ignored."""
    without_spaces = replace(as_column(text), lit(" "), lit(""))
    pairs = zip_with(
        split(left(without_spaces, length(without_spaces) - 1), ""),
        split(substr(without_spaces, lit(2)), ""),
        lambda first, second: shiftleft(F.ascii(first).cast("long"), _CODE_POINT_BITS)
        + F.ascii(second),
    )
    return when(length(without_spaces) > 1, array_distinct(pairs)).otherwise(
        array().cast("array<long>")
    )


def edit_patterns(text: Column | str) -> Column:
    """Generate a pattern for every prefix/suffix split of the text that skips zero or one code point.

    Two distinct strings share a pattern if and only if their edit distance is 1 (one insertion, deletion
    or substitution), so an equi-join on patterns finds exactly those pairs.
    """
    text = as_column(text)

    def build_patterns(skip_count: int) -> Column:
        positions = F.filter(
            sequence(lit(0), length(text)), lambda pos: pos + skip_count <= length(text)
        )
        return transform(
            positions,
            lambda pos: concat(
                pos.cast("string"),
                lit(":"),
                left(text, pos),
                substr(text, pos + skip_count + 1),
            ),
        )

    return concat(build_patterns(0), build_patterns(1))
