"""Column helpers for ratios, per-90 rates and currency parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_GAME = 90

# Amount format and unit suffixes in the clubs source, e.g. "+€2.05m" or "€-450k".
_EURO_AMOUNT_PATTERN = r"\A\+?€(-?[0-9]{1,6}(?:\.[0-9]{1,2})?)(k|m|bn)?\z"
_UNIT_MULTIPLIERS = {"": 1, "k": 1_000, "m": 1_000_000, "bn": 1_000_000_000}
_BREAK_EVEN = "+-0"


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, per: int = 1
) -> Column:
    """Compute `numerator * per / denominator` for integer columns, rounded half away from zero.

    Returns null on division by zero. Uses decimal arithmetic because doubles round exact halves
    such as 0.45 incorrectly.
    """
    quotient = F.try_divide(numerator.cast("decimal(20,0)") * per, denominator)
    return F.round(quotient, scale).cast(f"decimal(10,{scale})")


def per_90(amount: str, minutes: str = "minutes") -> Column:
    """Return the unrounded per-90 rate of a SQL expression, or null unless minutes are positive."""
    return F.expr(
        f"if({minutes} > 0, ({amount}) * {MINUTES_PER_GAME} / {minutes}, NULL)"
    )


def parse_euros(text: Column) -> Column:
    """Parse a euro amount such as `+€2.05m`, returning null for unrecognised formats."""
    number = F.regexp_extract(text, _EURO_AMOUNT_PATTERN, 1).try_cast("decimal(8,2)")
    units = F.create_map(
        *[F.lit(item) for pair in _UNIT_MULTIPLIERS.items() for item in pair]
    )
    amount = number * F.try_element_at(
        units, F.regexp_extract(text, _EURO_AMOUNT_PATTERN, 2)
    )
    return F.when(text == _BREAK_EVEN, 0).otherwise(amount).cast("decimal(18,2)")
