"""Parse text fields into typed values. A field that does not fully match its format yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats used by the feeds. Spark's casts are more lenient (padding, exponents, dates without a time).
INTEGER = r"[+-]?\d{1,18}"
DECIMAL_PATTERN = r"[+-]?(?:\d{1,9}(?:\.\d{1,6})?|\.\d{1,6})"
YEAR_PATTERN = r"(?:19|[2-9]\d)\d\d"
LOG_TIME_PATTERN = rf"(\d\d?)/(\d\d?)/({YEAR_PATTERN}) (\d\d?:\d\d?)"
METER_TIME_PATTERN = rf"{YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"

AMOUNT_TYPE = "decimal(15,6)"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits as a bigint."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def amount(text: Column) -> Column:
    """Parse a number such as ``3``, ``.5`` or ``-2.75`` as an exact decimal."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def log_time(text: Column) -> Column:
    """Parse ``month/day/year hour:minute`` as a ``TIMESTAMP_NTZ``."""
    reordered = F.regexp_replace(text, LOG_TIME_PATTERN, "$3-$1-$2 $4")
    return F.when(matches(text, LOG_TIME_PATTERN), reordered.try_cast("timestamp_ntz"))


def meter_time(text: Column) -> Column:
    """Parse ``year-month-day hour:minute:second`` as a ``TIMESTAMP_NTZ``."""
    return F.when(matches(text, METER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, used to deduplicate without shuffling full lines."""
    return F.unhex(F.sha2(text, 256))
