"""Column expressions and transformations shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
)

from tallyroad.operators.rows import quoted_col, unique_column_name

ROW_KEY_TYPE = "struct<nameless:boolean, doc_id:bigint, digest:binary>"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized ``text``."""
    return docs_df.select(doc_id(), sanitize_text().alias("text"))


def total_text_bytes(docs_df: DataFrame) -> int:
    """Compute the total text size in bytes in a single pass."""
    return docs_df.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return unhex(sha2(text, 256))


def row_key() -> Column:
    """Build a key that sorts by id, nulls last, and uses the text digest to distinguish null or duplicate ids."""
    # Match the type the key has once stored, so joins need no cast, which would add a shuffle.
    return struct(isnull("doc_id"), doc_id(), digest(sanitize_text())).cast(
        ROW_KEY_TYPE
    )


def first_row_per_key(df: DataFrame, key_col: str, *order: Column | str) -> DataFrame:
    """Return the first row for each key. Each task drops its other rows before the shuffle, which avoids key skew."""
    rank_col = unique_column_name("_rank", df)
    ranked_df = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key_col).orderBy(*order or [key_col])),
    )
    return ranked_df.where(col(rank_col) == 1).drop(rank_col)


def select_rows_by_key(docs_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs_df`` for each :func:`row_key` value in ``keys``, which must be distinct.

    Ties on id and text are broken by sorting the other columns as strings. The text is shuffled once.
    """
    key_col = unique_column_name("_key", docs_df)
    other_cols = [
        quoted_col(name) for name in docs_df.columns if name.lower() != "text"
    ]
    deduped_df = first_row_per_key(
        docs_df.withColumn(key_col, row_key()),
        key_col,
        isnull("text"),
        struct(*other_cols).cast("string"),
    )
    return deduped_df.join(keys.toDF(key_col), key_col).drop(key_col)
