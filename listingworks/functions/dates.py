"""Expressions for posting dates, date keys and run times, independent of the system clock and session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    expr,
    format_string,
    lit,
    make_dt_interval,
    regexp_extract,
    rpad,
    str_to_map,
    substring_index,
    translate,
    try_element_at,
    when,
)

from listingworks.config import NIGHTLY_START
from listingworks.functions.text import case_when

# Month names in calendar order.
ENGLISH_MONTHS = "january february march april may june july august september october november december"
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"

_DAY_MONTH = r"^[0-9]{1,2} (\p{L}++)"
_MONTH_LETTERS = "".join(sorted(set(ENGLISH_MONTHS + FRENCH_MONTHS)))
_MONTH_NUMBERS = ",".join(
    f"{name}:{number}"
    for names in (ENGLISH_MONTHS, FRENCH_MONTHS)
    for number, name in enumerate(names.split(), 1)
)

# Posting date formats. The first match takes precedence, so "Aujourd'hui" falls under the "days" rule.
DATE_RULES = {
    "today": "(?i)minute|heure",
    "days": "(?i)jour",
    "months": "(?i)mois",
    "day_month": _DAY_MONTH,
}


def date_rule(text: Column) -> Column:
    """Return the name of the first rule that matches a date string, or ``default`` if none matches."""
    return case_when(
        (text.rlike(pattern), name) for name, pattern in DATE_RULES.items()
    ).otherwise("default")


def parse_posted_date(text: Column, number: Column, run_date: Column) -> Column:
    """Parse a date string such as ``il y a 3 jours`` or ``5 mars`` relative to ``run_date``.

    ``number`` is ``parse_digits(text)``; pass a precomputed column, since it is used several times. Returns the run
    date if no rule matches, or null if a rule matches but the date is invalid.
    """
    offset = -number.cast("int")
    days_since_year_one = datediff(run_date, expr("DATE '0001-01-01'"))
    months_since_year_one = F.year(run_date) * 12 + F.month(run_date) - 13
    dates_by_rule = {
        "today": run_date,
        "days": when(number <= days_since_year_one, date_add(run_date, offset)),
        "months": when(number <= months_since_year_one, add_months(run_date, offset)),
        "day_month": parse_day_month(text, F.year(run_date)),
    }
    return case_when(
        (text.rlike(pattern), dates_by_rule[name])
        for name, pattern in DATE_RULES.items()
    ).otherwise(run_date)


def parse_day_month(text: Column, year: Column) -> Column:
    """Parse a prefix such as ``5 mars`` or ``25 December`` as a date in a four-digit ``year``; null if invalid."""
    month_text = translate(
        regexp_extract(text, _DAY_MONTH, 1), _MONTH_LETTERS.upper(), _MONTH_LETTERS
    )
    month = try_element_at(str_to_map(lit(_MONTH_NUMBERS)), month_text)
    # An unknown month is formatted as "null", which fails the cast just as 31 February does.
    return format_string(
        "%s-%s-%s", year, month, substring_index(text, " ", 1)
    ).try_cast("date")


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)).cast(
        "bigint"
    )


def month_name(date: Column) -> Column:
    """Return the English month name, right-padded with spaces to nine characters to match the date dimension."""
    return rpad(date_format(date, "MMMM"), 9, " ")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock datetime to a timestamp literal without a time zone."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def calendar_day(col_name: str) -> Column:
    """Return the calendar date of a date or timestamp column."""
    return col(col_name).cast("date")


def nightly_run_time(col_name: str) -> Column:
    """Return the nightly run's start timestamp on the calendar date of a date or timestamp column."""
    start_offset = make_dt_interval(
        hours=lit(NIGHTLY_START.hour), mins=lit(NIGHTLY_START.minute)
    )
    return calendar_day(col_name).cast("timestamp_ntz") + start_offset
