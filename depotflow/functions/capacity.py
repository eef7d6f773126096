"""The capacity rule applied to one candidate warehouse for one receipt.

With stock ``s``, capacity ``m`` and quantity ``q`` (missing stock or capacity
read as 0):

* ``m > 0``: ``HIGH_OCCUPANCY`` when ``(s + q) / m > 0.95`` -- exactly 0.95
  passes -- and ``INSUFFICIENT_SPACE`` when ``m - s < q``;
* ``m <= 0``: ``CAPACITY_UNDEFINED`` when ``q > 0``;
* a NULL quantity gives ``INVALID_QUANTITY`` and nothing else.

``min_units`` plays no part.  A candidate passes when it has no reason.  The
division is in doubles through ``try_divide`` so ANSI mode never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest share of a warehouse's capacity a receipt may fill, inclusive.
MAX_OCCUPANCY = 0.95

HIGH_OCCUPANCY = "HIGH_OCCUPANCY"
INSUFFICIENT_SPACE = "INSUFFICIENT_SPACE"
CAPACITY_UNDEFINED = "CAPACITY_UNDEFINED"
INVALID_QUANTITY = "INVALID_QUANTITY"

#: Reasons in the order they are listed.
REASONS = (INVALID_QUANTITY, HIGH_OCCUPANCY, INSUFFICIENT_SPACE, CAPACITY_UNDEFINED)


def occupancy(stock: Column, max_units: Column, quantity: Column) -> Column:
    """``(s + q) / m`` as a double; NULL when ``m <= 0`` or ``q`` is NULL."""
    total = stock.cast("double") + quantity.cast("double")
    return F.when(max_units > 0, F.try_divide(total, max_units.cast("double")))


def free_space(stock: Column, max_units: Column, quantity: Column) -> Column:
    """``m - s``; NULL when ``m <= 0`` or ``q`` is NULL."""
    return F.when((max_units > 0) & quantity.isNotNull(), F.try_subtract(max_units, stock))


def capacity_reasons(
    stock: Column, max_units: Column, quantity: Column, max_occupancy: float = MAX_OCCUPANCY
) -> Column:
    """``array<string>`` of the reasons the candidate fails, in rule order."""
    occ = occupancy(stock, max_units, quantity)
    space = F.try_subtract(max_units, stock)
    checked = F.array_compact(
        F.array(
            F.when((max_units > 0) & (occ > F.lit(max_occupancy)), F.lit(HIGH_OCCUPANCY)),
            F.when((max_units > 0) & (space < quantity), F.lit(INSUFFICIENT_SPACE)),
            F.when((max_units <= 0) & (quantity > 0), F.lit(CAPACITY_UNDEFINED)),
        )
    )
    return F.when(quantity.isNull(), F.array(F.lit(INVALID_QUANTITY))).otherwise(checked)


def capacity_passes(
    stock: Column, max_units: Column, quantity: Column, max_occupancy: float = MAX_OCCUPANCY
) -> Column:
    """True when the candidate has no reason to fail (boolean form of the rule)."""
    occ = occupancy(stock, max_units, quantity)
    ok_filled = ~(
        (occ > F.lit(max_occupancy)) | (F.try_subtract(max_units, stock) < quantity)
    )
    return (
        F.when(quantity.isNull(), F.lit(False))
        .when(max_units > 0, ok_filled)
        .otherwise(quantity <= 0)
    )


def most_units(max_units: Column, max_occupancy: float = MAX_OCCUPANCY) -> Column:
    """The greatest whole number of units whose share of ``max_units`` (above 0) is allowed."""
    near = F.floor(max_units * F.lit(max_occupancy))  # rounding can put it one off

    def allowed(units: Column) -> Column:
        return units.cast("double") / max_units.cast("double") <= F.lit(max_occupancy)

    return F.when(allowed(near + 1), near + 1).when(allowed(near), near).otherwise(near - 1)
