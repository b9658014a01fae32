"""Dimension source for streaming jobs. Dimensions are reloaded for every micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillflow.operators.lookups import Dimensions
from tillflow.sources.dimension_store import DIMENSION_TABLES, DimensionStore
from tillflow.sources.files import spooled
from tillflow.sources.shop_tables import ShopTables

# Dimensions that grow with the business, mapped to their foreign key column in the facts.
_GROWING_DIMENSION_KEYS = {"users": "user_id", "skus": "sku_id"}


@dataclass(frozen=True)
class DimensionSource:
    """Dimensions backed by a ``DimensionStore``, or by ``ShopTables`` if ``is_store`` is false.

    Only the listed ``kinds`` are read (default: all six). A growing dimension over ``large_bytes``
    is filtered to the batch's join keys, so that a small batch never shuffles a large table.
    """

    path: str
    is_store: bool = True
    kinds: tuple[str, ...] = ()
    large_bytes: int = 10 * 2**20

    @contextmanager
    def serving(self, facts: DataFrame) -> Iterator[tuple[DataFrame, Dimensions]]:
        """Yield the fact batch and the current dimensions, to be joined within the context."""
        tables = (DimensionStore if self.is_store else ShopTables)(
            facts.sparkSession, self.path
        )
        large_dimensions = {
            kind: join_key
            for kind, join_key in _GROWING_DIMENSION_KEYS.items()
            if join_key in facts.columns
            and kind in (self.kinds or _GROWING_DIMENSION_KEYS)
            and tables.is_larger_than(DIMENSION_TABLES[kind][0], self.large_bytes)
        }
        with spooled(facts) if large_dimensions else nullcontext(facts) as batch_df:
            ids = {
                kind: batch_df.select(join_key).toDF("id")
                for kind, join_key in large_dimensions.items()
            }
            yield batch_df, tables.dimensions(*self.kinds, **ids)
