"""Enrich fact tables with dimension attributes.

Every lookup is a left join, so rows with an unmatched or null join key are preserved. No join hints
are used: Spark broadcasts a dimension that is under the size threshold, and otherwise uses a
shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.columns import ColumnOrName, as_column
from tillflow.functions.times import age_years


@dataclass(frozen=True)
class Dimensions:
    """The six dimension tables, each unique on ``id``. An omitted table yields null columns."""

    users: DataFrame | None = None
    provinces: DataFrame | None = None
    skus: DataFrame | None = None
    spus: DataFrame | None = None
    trademarks: DataFrame | None = None
    categories: DataFrame | None = None


@dataclass(frozen=True)
class Lookup:
    """Specification of a single dimension lookup.

    ``key`` is evaluated on the fact table and joined to ``table_key``, which must be unique.
    ``outputs`` may reference fact columns and, as ``dim.NAME``, columns of the matched row.
    """

    table: DataFrame
    key: ColumnOrName
    outputs: Mapping[str, ColumnOrName]
    table_key: str = "id"


def lookup_dim(facts: DataFrame, lookup: Lookup) -> DataFrame:
    """Left join a dimension and add the lookup's output columns, preserving the row count."""
    dim_df = lookup.table.select(lookup.table_key, struct("*")).toDF("_dim_key", "dim")
    joined = facts.join(dim_df, as_column(lookup.key) == col("_dim_key"), "left")
    outputs = {name: as_column(value) for name, value in lookup.outputs.items()}
    return joined.withColumns(outputs).drop("_dim_key", "dim")


def enrich(facts: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Apply lookups in order, so each can reference the outputs of earlier ones."""
    return reduce(lookup_dim, lookups, facts)


def with_user(
    facts: DataFrame, users: DataFrame | None, as_of: date | None = None
) -> DataFrame:
    """Add the gender and the age on ``as_of`` (default: today) for ``user_id``."""
    outputs = {
        "user_gender": "dim.gender",
        "user_age": age_years("dim.birthday", as_of),
    }
    return _with_dimension(facts, users, schemas.USER, "user_id", outputs)


def with_province(facts: DataFrame, provinces: DataFrame | None) -> DataFrame:
    """Add the province name, area code and ISO codes for ``province_id``."""
    outputs = {
        "province_name": "dim.name",
        "province_area_code": "dim.area_code",
        "province_iso_code": "dim.iso_code",
        "province_3166_2_code": "dim.iso_3166_2",
    }
    return _with_dimension(facts, provinces, schemas.PROVINCE, "province_id", outputs)


def with_sku(facts: DataFrame, skus: DataFrame | None) -> DataFrame:
    """Add the SKU name, price, and product, brand and category IDs for ``sku_id``.

    An existing ``sku_name`` is preserved only if the SKU has no match in the dimension.
    """
    fallback_name = col("sku_name") if "sku_name" in facts.columns else None
    outputs = {
        "sku_name": when(col("dim.id").isNotNull(), col("dim.sku_name")).otherwise(
            fallback_name
        ),
        "sku_price": "dim.price",
        "spu_id": "dim.spu_id",
        "tm_id": "dim.tm_id",
        "category3_id": "dim.category3_id",
    }
    return _with_dimension(facts, skus, schemas.SKU, "sku_id", outputs)


def with_spu(facts: DataFrame, spus: DataFrame | None) -> DataFrame:
    """Add the product name for ``spu_id``."""
    return _with_dimension(
        facts, spus, schemas.SPU, "spu_id", {"spu_name": "dim.spu_name"}
    )


def with_trademark(facts: DataFrame, brands: DataFrame | None) -> DataFrame:
    """Add the brand name for ``tm_id``."""
    return _with_dimension(
        facts, brands, schemas.TRADEMARK, "tm_id", {"tm_name": "dim.tm_name"}
    )


def with_category(facts: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Add the category name for ``category3_id``."""
    outputs = {"category3_name": "dim.name"}
    return _with_dimension(facts, categories, schemas.CATEGORY, "category3_id", outputs)


def with_product(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add SKU attributes, then look up the SKU's product, brand and category names."""
    return (
        with_sku(facts, dimensions.skus)
        .transform(with_spu, dimensions.spus)
        .transform(with_trademark, dimensions.trademarks)
        .transform(with_category, dimensions.categories)
    )


def _with_dimension(
    facts: DataFrame,
    table: DataFrame | None,
    schema: StructType,
    join_key: str,
    outputs: Mapping[str, ColumnOrName],
) -> DataFrame:
    if table is not None:
        return lookup_dim(facts, Lookup(table, join_key, outputs))
    unmatched = facts.withColumn("dim", lit(None).cast(schema))
    return unmatched.withColumns(
        {c: as_column(value) for c, value in outputs.items()}
    ).drop("dim")
