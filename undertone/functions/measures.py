"""Column functions for review dates, ratings and lengths. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400
MIN_STARS, MAX_STARS = 1, 5

# Date format used in review documents, such as "03 7, 2019".
_DOCUMENT_DATE_PATTERN = r"\A([0-9]{1,2}) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"

# Optional scheme, lowercase host, optional port and path, and at most one trailing line break. Host labels use
# possessive quantifiers and the TLD is checked with a lookbehind, so that long hosts cannot overflow the stack.
_URL_PATTERN = r"\A(?:https?://)?[a-z0-9]++(?:[-.][a-z0-9]++)++(?<=\.[a-z]{2,5})(?::[0-9]{1,5})?(?:/.*)?$"


def is_url(text: Column) -> Column:
    """Return whether the entire text looks like a URL."""
    return text.rlike(_URL_PATTERN)


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is between 1 and 5 stars, inclusive."""
    return rating.between(MIN_STARS, MAX_STARS)


def truncate_rating(rating: Column) -> Column:
    """Truncate the rating towards zero, or return null if the result does not fit in a 32-bit integer."""
    return rating.try_cast("int")


def word_count(text: Column) -> Column:
    """Count space-delimited tokens, ignoring trailing empty ones. An empty string gives 1, an all-space string 0."""
    trimmed = rtrim(text)
    n_spaces = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return when((trimmed == "") & (text != ""), 0).otherwise(n_spaces + 1)


def extract_year(date_text: Column) -> Column:
    """Extract the integer after the first comma, without validating the rest of the date."""
    return regexp_extract(date_text, r"\A[^,]*,\s*([+-]?[0-9]+)\s*\z", 1).try_cast(
        "int"
    )


def parse_document_date(date_text: Column) -> Column:
    """Parse a document date, or return null if the text is malformed or the date does not exist."""
    iso_date = regexp_replace(date_text, _DOCUMENT_DATE_PATTERN, "$3-$1-$2")
    return when(date_text.rlike(_DOCUMENT_DATE_PATTERN), iso_date.try_cast("date"))


def format_document_date(date: Column) -> Column:
    """Convert a date to the document format: two-digit month, day, comma, year."""
    month, day, year = (part(date).cast("string") for part in (F.month, F.day, F.year))
    return concat(lpad(month, 2, "0"), lit(" "), day, lit(", "), year)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_midnight_epoch(date: Column) -> Column:
    """Return midnight UTC of a date as 32-bit epoch seconds, or null on overflow."""
    return (unix_date(date).cast("bigint") * SECONDS_PER_DAY).try_cast("int")
