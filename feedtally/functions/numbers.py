"""Exact numeric coercion of decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money amounts: rounded half away from zero to four places, at most 14 digits
# before the point.
AMOUNT_TYPE = "decimal(18,4)"
# Converted amounts and totals keep ten places with no rounding.
TOTAL_TYPE = "decimal(28,10)"
# Exchange rates.
RATE_TYPE = "decimal(12,6)"

# Decimal text that a cast reads exactly and at once.
_SHORT = r"\A[+-]?[0-9]{0,17}(\.[0-9]{0,17})?\z"
# More digits before the point than any number used here can have.
_TOO_LONG = 30


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for the row."""
    return F.transform(F.array(value), use)[0]


def cut_decimal(text: Column, places: int) -> Column:
    """Decimal text without exponent, cut off after ``places`` decimals; NULL if it has over 30 digits before the point.

    The point is moved within the text, so no digit is rounded, however many
    there are and however large the exponent is.
    """

    def moved(digits: Column, point: Column) -> Column:
        # ``digits`` begins with a digit other than 0, and the point stands behind the first ``point`` of them.
        whole = F.when(point > 0, F.substring(F.rpad(digits, _TOO_LONG, "0"), F.lit(1), point)).otherwise("0")
        zeros = F.least(F.greatest(-point, F.lit(0)), F.lit(places))
        decimals = F.concat(F.repeat(F.lit("0"), zeros), F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.lit(places)))
        return F.concat(whole, F.lit("."), F.substring(decimals, 1, places) if places else F.lit("0"))

    def placed(parts: Column) -> Column:
        digits = F.ltrim(F.concat(parts["whole"], parts["decimals"]), F.lit("0"))
        zeros = F.length(parts["whole"]) + F.length(parts["decimals"]) - F.length(digits)
        exponent = F.coalesce(parts["exponent"].try_cast("int"), F.when(parts["exponent"].startswith("-"), -(1 << 30)).otherwise(1 << 30))
        point = (F.length(parts["whole"]) - zeros + exponent.cast("long")).alias("point")
        found = F.struct(digits.alias("digits"), F.greatest(point, F.lit(-places - 1)).alias("point"))
        return _let(found, lambda f: F.when((f["digits"] == "") | (f["point"] < -places), "0").when(
            f["point"] <= _TOO_LONG, moved(f["digits"], f["point"].cast("int"))
        ))

    mantissa = F.regexp_replace(F.substring_index(F.lower(text), "e", 1), r"\A[+-]", "")
    parts = F.struct(
        F.substring_index(mantissa, ".", 1).alias("whole"),
        F.when(F.contains(mantissa, F.lit(".")), F.substring_index(mantissa, ".", -1)).otherwise("").alias("decimals"),
        F.when(F.contains(F.lower(text), F.lit("e")), F.substring_index(F.lower(text), "e", -1)).otherwise("0").alias("exponent"),
    )
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), _let(parts, placed))


def to_amount(text: Column) -> Column:
    """DECIMAL(18,4) of decimal text, rounded half away from zero; NULL if it does not fit."""
    # The fifth decimal alone decides how the fourth is rounded.
    return F.when(text.rlike(_SHORT), text).otherwise(cut_decimal(text, 5)).try_cast(AMOUNT_TYPE)


def truncate_to_long(text: Column) -> Column:
    """BIGINT of decimal text truncated toward zero; NULL if it does not fit."""
    # Decimals are cut off as text, since a cast rounds those that don't fit.
    whole = F.when(text.rlike(_SHORT), F.concat(F.substring_index(text, ".", 1), F.lit(".0"))).otherwise(cut_decimal(text, 0))
    return whole.try_cast("decimal(38,1)").try_cast("bigint")


def times_rate(amount: Column, rate) -> Column:
    """Exact product of an amount and a rate, as DECIMAL(28,10)."""
    return (amount * F.lit(str(rate)).cast(RATE_TYPE)).cast(TOTAL_TYPE)


def total(col: Column) -> Column:
    """Exact sum of a money column, kept as DECIMAL(28,10)."""
    return F.sum(col).cast(TOTAL_TYPE)
