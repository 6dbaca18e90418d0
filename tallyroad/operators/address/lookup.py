"""A common lookup interface over two address reference sources: search service responses and the gazetteer."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyroad.operators.address.gazetteer import (
    get_buildings_with_key,
    building_sort_order,
)
from tallyroad.operators.address.replies import (
    MATCH_COLUMNS,
    MATCHED,
    NO_RESULT,
    NOT_REQUESTED,
    outcomes,
    reply_per_key,
)
from tallyroad.operators.joins import looks_small, lookup_join
from tallyroad.operators.ranking import first_per_key
from tallyroad.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def _to_match_results(buildings: DataFrame) -> DataFrame:
    return buildings.select("lookup_key", lit(MATCHED).alias("outcome"), *MATCH_COLUMNS)


@dataclass(frozen=True)
class Lookup:
    """Records with a lookup key, plus any pending steps to deduplicate them by key and classify them."""

    records: DataFrame
    steps: tuple[Transform, Transform] | None
    outcome_if_absent: str

    @classmethod
    def from_replies(cls, responses: DataFrame, earliest: bool = False) -> "Lookup":
        """Build a lookup from each key's latest or earliest response. Missing keys get ``NOT_REQUESTED``."""
        return cls(
            responses,
            (partial(reply_per_key, earliest=earliest), outcomes),
            NOT_REQUESTED,
        )

    @classmethod
    def from_gazetteer(cls, gazetteer: DataFrame) -> "Lookup":
        """Build a lookup from each key's top-ranked building. Missing keys get ``NO_RESULT``."""
        deduplicate = partial(
            first_per_key, keys=["lookup_key"], order=[building_sort_order()]
        )
        return cls(
            get_buildings_with_key(gazetteer),
            (deduplicate, _to_match_results),
            NO_RESULT,
        )

    def precomputed(self, addresses: DataFrame | None = None) -> "Lookup":
        """Materialize results for the keys in ``addresses`` (default: all keys) for reuse across jobs or batches."""
        return (
            replace(self, records=materialize(self._answers(addresses)), steps=None)
            if self.steps
            else self
        )

    def resolve(self, addresses: DataFrame) -> DataFrame:
        """Add ``outcome``, official address, building code and postcode to every address."""
        resolved = lookup_join(
            addresses, self._answers(addresses), ["lookup_key"], "left"
        )
        return resolved.fillna({"outcome": self.outcome_if_absent})

    def _answers(self, addresses: DataFrame | None) -> DataFrame:
        """Return one result per key, classifying only the records that ``addresses`` needs, regardless of its size."""
        if not self.steps:
            return self.records
        deduplicate, classify = self.steps
        if addresses is None:
            return classify(deduplicate(self.records))
        keys = addresses.select("lookup_key").distinct()
        if looks_small(keys):
            return classify(
                deduplicate(self.records.join(keys, "lookup_key", "left_semi"))
            )
        # Catalyst would push a semi join below the deduplication, shuffling every record of a hot key.
        # An inner join on the distinct keys is equivalent, is not pushed down, and reuses the deduplication's shuffle.
        return classify(deduplicate(self.records).join(keys, "lookup_key"))
