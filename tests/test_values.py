"""Tests for number and date parsing and phone number redaction. All phone numbers are synthetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from listingworks.functions import dates, numbers, phones
from listingworks.functions.text import parse_digits
from listingworks.operators.cleaning import type_rows
from listingworks.schemas import LONG, RAW_FIELDS, build_schema
from tests.support import (
    RUN_TIME,
    assert_column_mapping,
    create_df,
    collect_rows,
    create_staged_df,
    staged_row,
)

TODAY = RUN_TIME.date()


def test_parses_posted_dates(spark):
    same_day = [
        "il y a 5 minutes",
        "il y a 23 HEURES",
        "hier",
        "il y a 2 semaines",
        "Date Unknown",
        "123 mars",
        None,
    ]
    invalid = [
        "il y a un mois",
        "Aujourd'hui",
        "3 chambres",
        "31 February",
        "0 mai",
        "5 aout",
        "5 marsouins",
    ]
    out_of_range = [
        "739706 jours",
        "24303 mois",
        "il y a 99999999999 jours",
        f"{'9' * 40} mois",
    ]
    parsed_dates = {
        "il y a 2 jours": date(2026, 3, 29),
        "il y a 1 mois": date(2026, 2, 28),
        "Aujourd'hui 14:30": date(2022, 5, 1),
        "5 January": date(2026, 1, 5),
        "25 DÉCEMBRE 2019": date(2026, 12, 25),
        "739705 jours": date(1, 1, 1),
        "24302 mois": date(1, 1, 31),
    }
    expected = (
        parsed_dates
        | dict.fromkeys(same_day, TODAY)
        | dict.fromkeys(invalid + out_of_range)
    )
    assert_column_mapping(
        spark,
        lambda text: dates.parse_posted_date(text, parse_digits(text), lit(TODAY)),
        expected,
    )


def test_date_key_and_month_name(spark):
    assert_column_mapping(
        spark,
        lambda day: dates.date_key(day.cast("date")),
        {"2026-05-01": 20260501, "0001-12-31": 11231},
    )
    month_names = {"2026-05-01": "May      ", "1461-09-30": "September"}
    assert_column_mapping(
        spark, lambda day: dates.month_name(day.cast("date")), month_names
    )


def test_parse_price_strips_non_digits(spark):
    prices = {
        "1 250 000 DH": 1_250_000,
        "-1500,50": 150_050,
        "9" * 18: 10**18 - 1,
        "0" * 50 + "7": 7,
    }
    assert_column_mapping(
        spark,
        numbers.parse_price,
        prices | dict.fromkeys(["N/A", "", "٩٩", str(10**18), "9" * 50, None]),
    )


def test_parse_count_accepts_only_plain_integers(spark):
    counts = {"85": 85, " +7\t\n": 7, "-2147483648": -(2**31)}
    invalid = [
        "N/A",
        "85.5",
        "1e3",
        "8 5",
        "2147483648",
        "٦٦",
        "\u00a05",
        "\x015",
        "+",
        None,
    ]
    assert_column_mapping(spark, numbers.parse_count, counts | dict.fromkeys(invalid))


def test_property_age_requires_four_digit_year(spark):
    expected = {"2000": 26, "2030": -4} | dict.fromkeys(
        ["98", "2000\n", " 2000", "N/A"]
    )
    assert_column_mapping(
        spark, lambda year: numbers.property_age(year, 2026), expected
    )


def test_redact_title_replaces_ten_consecutive_digits(spark):
    expected = {
        " Villa 0600000000\t": "Villa [PHONE_REDACTED]\t",
        "212600000099": "[PHONE_REDACTED]99",
        "0" * 20: "[PHONE_REDACTED][PHONE_REDACTED]",
        "06 00 00 00 00": "06 00 00 00 00",
    }
    assert_column_mapping(spark, phones.redact_title, expected)


def test_mask_numbers_replaces_arbitrarily_long_digit_sequences(spark):
    expected = {
        "Tél. 06.00-00 00 00.": "Tél. [PHONE_REDACTED].",
        "06  00 00 00 00": "06  00 00 00 00",
        "1 " * 200_000: "[PHONE_REDACTED] ",
    }
    assert_column_mapping(spark, phones.mask_numbers, expected)


def test_format_percent_uses_two_decimal_places(spark):
    expected = {"0": "0.00%", "1": "0.13%", "100": "12.50%", "800": "100.00%"}
    assert_column_mapping(
        spark,
        lambda numerator: numbers.format_percent(numerator.cast("bigint"), lit(800)),
        expected,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.decimals(-(10**17), 10**17, places=11), st.integers(1, 10**12)),
        min_size=30,
    )
)
@example(
    [
        (Decimal("499999.99999999999"), 10**6),
        (Decimal(5), 2),
        (Decimal(-5), 2),
        (Decimal(10**24 - 1), 10**6),
    ]
)
def test_rounded_ratio_avoids_double_rounding(spark, cases):
    df = create_df(
        spark,
        ({"total": t, "n": n} for t, n in cases),
        build_schema(total=DecimalType(38, 11), n=LONG),
    )
    for scale in (0, 2):
        for row in collect_rows(
            df.withColumn("ratio", numbers.rounded_ratio(col("total"), col("n"), scale))
        ):
            exact = Fraction(row["total"]) / row["n"] * 10**scale
            assert Fraction(row["ratio"]) * 10**scale == int(
                exact + Fraction(1 if exact > 0 else -1, 2)
            )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.from_regex(r"[+-]?[0-9]{0,25} ?(jour|mois|mars)?", fullmatch=True),
        min_size=40,
    )
)
def test_type_conversion_handles_arbitrary_text(spark, texts):
    staged_df = create_staged_df(
        spark,
        *(
            staged_row(id, **dict.fromkeys(RAW_FIELDS, text))
            for id, text in enumerate(texts)
        ),
    )
    assert len(
        collect_rows(
            type_rows(staged_df.coalesce(1), dates.timestamp_ntz_literal(RUN_TIME))
        )
    ) == len(texts)
