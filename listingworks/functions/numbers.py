"""Numeric parsing and exact rounding. Non-numeric text parses to null instead of raising an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    count,
    lit,
    translate,
    try_divide,
    when,
)

from listingworks.functions.text import first_match, parse_digits
from listingworks.schemas import PRICE, UNIT_PRICE


def parse_price(text: Column) -> Column:
    """Parse all ASCII digits in the text as one price, ignoring signs and decimal separators; null if >= 10^18."""
    return parse_digits(text).try_cast(PRICE)


def parse_count(text: Column) -> Column:
    """Parse the text as a 32-bit integer, allowing a sign and surrounding whitespace."""
    # A failing try_cast raises and catches an exception, which is slow for a column that is largely "N/A".
    return when(text.rlike(r"^\s*+[+-]?[0-9]++\s*+\z"), text.try_cast("int"))


def parse_amount(text: Column, unit: str) -> Column:
    """Parse the first amount before ``unit``, allowing thousands separators and a decimal comma; null if >= 10^18."""
    space_chars = " \u00a0\u202f"
    amount_pattern = (
        rf"(?:[0-9]{{1,3}}(?:[{space_chars}.][0-9]{{3}})++|[0-9]++)(?:,[0-9]{{1,2}})?"
    )
    amount_text = first_match(
        text, rf"(?i)(?<![0-9])({amount_pattern})[{space_chars}]*+{unit}"
    )
    return translate(amount_text, f",.{space_chars}", ".").try_cast("decimal(20,2)")


def property_age(build_year: Column, reference_year: int) -> Column:
    """Return the years from a four-digit ``build_year`` to ``reference_year``; negative for unfinished buildings."""
    return when(
        build_year.rlike(r"^[0-9]{4}\z"), reference_year - build_year.try_cast("int")
    )


def price_per_m2(price: Column, surface: Column) -> Column:
    """Divide price by surface area to 11 decimal places; null if the area is 0."""
    return try_divide(price, surface).cast(UNIT_PRICE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """Return ``numerator / denominator`` rounded once to ``scale`` decimal places, with ties away from zero.

    Spark's decimal division and ``avg`` already round, and double rounding can be off by one in the last digit.
    Truncating the quotient at one extra decimal place ensures it is rounded only once.
    """
    truncation_scale = scale + 1
    integer_part = call_function("div", numerator, denominator)
    fractional_digits = call_function(
        "div", (numerator % denominator) * 10**truncation_scale, denominator
    )
    return F.round(
        integer_part + fractional_digits * lit(Decimal(1).scaleb(-truncation_scale)),
        scale,
    )


def rounded_mean(col_name: str) -> Column:
    """Aggregate a price column to its mean, rounded once to a whole number."""
    return rounded_ratio(F.sum(col_name), count(col_name)).cast("decimal(19,0)")


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double; null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with two decimal places, such as ``12.50%``."""
    return concat(
        rounded_ratio(numerator * 100, denominator, 2).cast("string"), lit("%")
    )
