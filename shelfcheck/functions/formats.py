"""Named value formats used by the validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The suite's two formats, as anchored regular expressions: an email address
# (letters including U+00C0-U+0233, digits and . - _ % + before the @, the
# same set without + after it, then a dot and a 2-4 letter suffix) and a
# North-American phone number with optional country code and area code.
EMAIL_FORMAT = r"^[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\-_%]+\.[A-Za-z]{2,4}$"
PHONE_FORMAT = r"^((\+[0-9]{1,2}\s)?\(?[0-9]{3}\)?[\s.-])?[0-9]{3}[\s.-][0-9]{4}$"

FORMATS = {"email": EMAIL_FORMAT, "phone number": PHONE_FORMAT}


def whole_value_pattern(pattern: str) -> str:
    """Make ``$`` mean the very end of the value.

    Java's ``$`` also matches before a final line break, so a value ending
    in a newline would pass; ``\\z`` does not allow that.
    """
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def matches_format(value: Column, pattern: str) -> Column:
    """True when the whole value matches, false when not, null for null."""
    return value.rlike(whole_value_pattern(pattern))


def email_valid(value: Column) -> Column:
    return matches_format(value, EMAIL_FORMAT)


def phone_valid(value: Column) -> Column:
    return matches_format(value, PHONE_FORMAT)


def invalid_count(value: Column, pattern: str) -> Column:
    """Aggregate: non-null values that do not match the format."""
    return F.count_if(value.isNotNull() & ~matches_format(value, pattern))
