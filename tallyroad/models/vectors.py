"""Build sparse feature vectors with native column expressions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType


def sparse_vector_agg(
    size: int, index_col: str, value_col: str, divisor: Column | None = None
) -> Column:
    """Aggregate a group's rows into one MLlib sparse vector. ``index_col`` must be unique within the group.

    Spark has no built-in function to construct a sparse vector, so this parses one from its JSON representation.
    """
    entries = sort_array(collect_list(struct(index_col, value_col)))
    values = (
        entries[value_col]
        if divisor is None
        else transform(entries[value_col], lambda x: x / divisor)
    )
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries[index_col],
        "values": values,
    }
    vector_struct = struct(
        struct(*(field.alias(name) for name, field in fields.items())).alias("vector")
    )
    return from_json(to_json(vector_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
