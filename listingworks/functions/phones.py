"""Detect and redact phone numbers in listing text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from listingworks.config import PHONE_MARKER

# Title redaction uses the strict pattern: ten contiguous digits. The audit uses the broader one, which also allows
# a single space, dot or hyphen between digits.
CONTIGUOUS_PHONE_PATTERN = "[0-9]{10}"
_NEXT_DIGIT = "(?:[ .-]?[0-9])"
SEPARATED_PHONE_PATTERN = f"[0-9]{_NEXT_DIGIT}{{9,}}+"


def redact_title(title: Column) -> Column:
    """Trim the title and replace every ten contiguous digits with a redaction marker."""
    return regexp_replace(trim(title), CONTIGUOUS_PHONE_PATTERN, PHONE_MARKER)


def count_redactions(title: Column) -> Column:
    """Count the redaction markers that ``redact_title`` would insert."""
    return coalesce(regexp_count(title, lit(CONTIGUOUS_PHONE_PATTERN)), lit(0))


def has_phone_number(text: Column) -> Column:
    """Check whether the text contains a phone number, with or without separators."""
    return text.rlike(SEPARATED_PHONE_PATTERN)


def count_phone_numbers(text: Column) -> Column:
    """Count the phone numbers in the text, with or without separators."""
    return regexp_count(text, lit(SEPARATED_PHONE_PATTERN))


def count_redactable_phone_numbers(text: Column) -> Column:
    """Count the phone numbers with ten contiguous digits, which title redaction would match."""
    return regexp_count(text, lit(f"{CONTIGUOUS_PHONE_PATTERN}{_NEXT_DIGIT}*+"))


def mask_numbers(text: Column) -> Column:
    """Replace each full phone number with a redaction marker."""
    return regexp_replace(text, SEPARATED_PHONE_PATTERN, PHONE_MARKER)
