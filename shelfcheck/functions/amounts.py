"""Money arithmetic on order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(list_price: Column | str = "list_price", quantity: Column | str = "quantity") -> Column:
    """Unit price times quantity, exact in decimal; discount is not applied.

    ``decimal(18,2) * int`` is ``decimal(29,2)``; null when either side is null.
    """
    price = F.col(list_price) if isinstance(list_price, str) else list_price
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * qty
