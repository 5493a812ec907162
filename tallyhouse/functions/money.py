"""Price expressions that use exact decimals, so sums don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from tallyhouse.columns import ColumnOrName, to_column

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_PRICE_PATTERN = r"\A[$ ]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))[$ ]*+\z"


def parse_currency(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a string such as `$8.75 ` as a price, rounding half cents away from zero.

    Dollar signs and spaces are stripped from both ends. The rest must be a plain decimal with an
    optional sign and no thousands separator or exponent. Malformed values fail the job if `strict`
    is true, and become null otherwise.
    """
    text = to_column(text)
    price = nullif(regexp_extract(text, _PRICE_PATTERN, 1), lit("")).try_cast(
        PRICE_TYPE
    )
    if not strict:
        return price
    parse_error = raise_error(concat(lit("malformed price: "), text))
    return when(text.isNotNull(), coalesce(price, parse_error))


def line_amounts(price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return a struct of `revenue` (price * quantity) and `unit_price` (price / quantity).

    Which field is meaningful depends on whether the price is per unit or per line. The unit
    price is null for a quantity of 0.
    """
    price = to_column(price)
    quantity = to_column(quantity)
    return struct(
        (price * quantity).cast(TOTAL_TYPE).alias("revenue"),
        try_divide(price.cast("double"), quantity).alias("unit_price"),
    )


def money_total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(to_column(amount).cast(TOTAL_TYPE)), lit(0).cast(TOTAL_TYPE))
