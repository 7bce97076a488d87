"""Parsers for key/value sort records and comma-separated repository listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the ten fixed key ranges, in byte order ('D ' is D and a space).
SORT_BOUNDS = ("A", "B", "C", "D ", "E", "F", "G", "H", "I")
KEY_LENGTH = 15
VALUE_LENGTH = 40


def key_value(line: str | Column = "line") -> tuple[Column, Column]:
    """Key before the first tab and value after it ('' without a tab); nothing trimmed."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, "\t", 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def record_valid(key: str = "key", value: str = "value", require: str = "any") -> Column:
    """A record is kept when one length is right (``any``) or both are (``all``)."""
    key_ok = F.length(key) == KEY_LENGTH
    value_ok = F.length(value) == VALUE_LENGTH
    if require == "any":
        return key_ok | value_ok
    if require == "all":
        return key_ok & value_ok
    raise ValueError(f"require must be 'any' or 'all', not {require!r}")


def range_bucket(key: str = "key", bounds=SORT_BOUNDS) -> Column:
    """Number of bounds strictly below the key (0..len(bounds)); keys above the last go last."""
    below = [(F.col(key) > F.lit(b)).cast("int") for b in bounds]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return total


# Repository listing: field positions of a comma-separated line (no quoting).
REPO_NAME, REPO_LANGUAGE, REPO_STARS, REPO_FIELDS = 0, 1, 12, 13
INTEGER_FIELD = r"^-?[0-9]+\z"


def repo_fields(line: str = "line") -> Column:
    """Fields of a listing line split at every ',' (no quoting, empty fields kept)."""
    return F.split(F.col(line), ",", -1)


def parse_int64(field: Column) -> Column:
    """Base-10 64-bit integer of optional '-' and digits, else null (no trimming)."""
    return F.when(field.rlike(INTEGER_FIELD), field.try_cast("bigint"))


def is_repo_header(fields: Column) -> Column:
    """True for a header line (field 0 'name' and field 1 'language')."""
    return ((F.get(fields, REPO_NAME) == F.lit("name"))
            & (F.get(fields, REPO_LANGUAGE) == F.lit("language")))
