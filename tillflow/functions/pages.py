"""Column expressions that classify page views as entry pages, product clicks or searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillflow.functions.times import from_epoch_ms, is_epoch_ms, shop_date


def has_event_time() -> Column:
    """Check whether the page view has a valid event time."""
    return is_epoch_ms("ts")


def page_day() -> Column:
    """Return the shop-local date of the page view."""
    return shop_date(from_epoch_ms("ts"))


def is_entry() -> Column:
    """Check whether the page starts a visit: ``last_page_id`` is null, not just an empty string."""
    return col("page.last_page_id").isNull()


def is_product_click() -> Column:
    """Check whether the page is a SKU detail page."""
    return (col("page.page_id") == "good_detail") & (col("page.item_type") == "sku_id")


def is_search() -> Column:
    """Check whether the page view has a search query, regardless of its ``page_id``."""
    return (col("page.item_type") == "keyword") & col("page.item").isNotNull()
