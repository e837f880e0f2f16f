"""Expressions that classify rows of the action table by action type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.text import is_filled

NO_ID = -1


def has_id(column: str) -> Column:
    """Return true if a click id is neither null nor the sentinel value -1."""
    return F.col(column).isNotNull() & (F.col(column) != NO_ID)


def id_or_null(column: str) -> Column:
    """Return the click id, replacing the sentinel value -1 with null."""
    return F.when(has_id(column), F.col(column))


def is_click() -> Column:
    """Return true for rows with a clicked category."""
    return has_id("click_category_id")


def is_product_click() -> Column:
    """Return true for clicks that also have a product id."""
    return is_click() & has_id("click_product_id")


def is_order() -> Column:
    """Return true for rows with order category ids, excluding clicks."""
    return ~is_click() & is_filled("order_category_ids")


def is_payment() -> Column:
    """Return true for rows with payment category ids, excluding clicks and orders."""
    return (
        ~is_click() & ~is_filled("order_category_ids") & is_filled("pay_category_ids")
    )


def is_search() -> Column:
    """Return true for rows with a search keyword, excluding clicks, orders and payments."""
    is_shopping_action = (
        is_click() | is_filled("order_category_ids") | is_filled("pay_category_ids")
    )
    return ~is_shopping_action & is_filled("search_keyword")


def shopping_kind() -> Column:
    """Return the first match of ``click``, ``order`` or ``pay``, else null. Avoids reading the large keyword column."""
    return (
        F.when(is_click(), "click")
        .when(is_filled("order_category_ids"), "order")
        .when(is_filled("pay_category_ids"), "pay")
    )


def action_kind() -> Column:
    """Return the first match of ``click``, ``order``, ``pay`` or ``search``, else ``other``."""
    return (
        shopping_kind().when(is_filled("search_keyword"), "search").otherwise("other")
    )


def counts_by_kind(*kinds: str) -> list[Column]:
    """Build a ``<kind>_count`` aggregate over the ``kind`` column for each value in ``kinds``."""
    return [F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in kinds]
