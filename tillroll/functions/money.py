"""Exact money arithmetic.

Prices arrive as doubles.  A line's value is the exact decimal product of
quantity and price, rounded half-up to cents.  From there every sum is a
sum of whole cents, which is exact whatever the order of the lines; means and ratios are rounded half-up with
integer arithmetic so no binary fraction can tip a half-cent the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double price becomes a decimal through its shortest decimal text, so 2.55
# becomes exactly 2.55.  Doubles hold 17 digits: small prices need many decimal
# places, large ones few.
PRICE_TYPES = ["decimal(27,27)", "decimal(27,17)", "decimal(27,7)"]
PRICE_SCALE = 8
# Whole numbers below this are exact as doubles.
EXACT_DOUBLE = 2.0 ** 53
# Larger amounts count as this one, so that sums of very many still fit a decimal.
LARGEST_AMOUNT = 1e28


def line_total(quantity: Column, price: Column) -> Column:
    """quantity x price rounded half-up to 2 places, as a double.

    The product is an exact decimal for prices below 1e20; a double of a
    larger amount holds no cents, so there it is the plain product.  A price of
    whole cents needs no decimals: its product is a whole number of cents.
    """
    cents = F.rint(price * 100)
    product = quantity * cents
    whole = (cents / F.lit(100.0) == price) & (F.abs(cents) < 1e13) & (F.abs(product) < EXACT_DOUBLE)
    units = quantity.cast("decimal(10,0)")
    exact = [F.round(units * price.try_cast(t), 2).cast("double") for t in PRICE_TYPES]
    return F.coalesce(F.when(whole, product / F.lit(100.0)), *exact, quantity * price)


def to_cents(amount: Column) -> Column:
    """A two-place money value (double or decimal) as whole cents (decimal, so
    that the largest amounts fit)."""
    return (F.least(amount, F.lit(LARGEST_AMOUNT)).cast("decimal(36,2)") * 100).cast("decimal(38,0)")


def cents_to_money(cents: Column) -> Column:
    """Whole cents back to a double with two places."""
    return cents / F.lit(100.0)


def half_up_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, as a decimal.

    Both arguments must be integral.  The quotient is formed with exact
    decimal arithmetic, so it is right for any group size.  Null when
    ``den`` is zero or null.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` for integral arguments, rounded half-up to ``places``
    decimals and returned as a double."""
    scale = 10 ** places
    return half_up_ratio(num * F.lit(scale), den) / F.lit(float(scale))


def rounded_mean_cents(sum_cents: Column, count: Column) -> Column:
    """Mean of a cents column, rounded half-up to 2 places, as a double."""
    return half_up_ratio(sum_cents, count) / F.lit(100.0)


def mean_price(price: Column) -> Column:
    """Mean of a group's prices, rounded half-up to 2 places.

    Prices are summed in 1e-8 units, exact whatever their order; where one is too
    large for that, cents no longer matter and the plain mean is taken.
    """
    units = (price.try_cast("decimal(30,8)") * F.lit(10 ** PRICE_SCALE)).cast("decimal(38,0)")
    lines = F.count(price).cast("decimal(38,0)")
    exact = half_up_ratio(F.try_sum(units), lines * F.lit(10 ** (PRICE_SCALE - 2))) / F.lit(100.0)
    return F.when(F.count(units) == F.count(price), exact).otherwise(F.avg(price))
