"""Text column functions for issue messages and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A brace pair whose content has no whitespace or brace, such as {10,529.55} or {N/A}.
VALUE_SLOT = r"\{[^\s{}]*\}"
# From the first brace of a line to its last (the dot stops at line breaks).
OUTER_SLOTS = r"\{.*\}"
# The content of one value slot.
VALUE_SLOT_CONTENT = r"\{([^\s{}]*)\}"
# A plain decimal number once thousands separators are removed.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The numeric prefix of a reporter, e.g. "90123 - ".
REPORTER_PREFIX = r"[0-9]{5} - "


def mask_values(text: Column) -> Column:
    """Replace every space-free ``{...}`` value by ``{}``."""
    return F.regexp_replace(text, VALUE_SLOT, "{}")


def mask_outer(text: Column) -> Column:
    """On each line, replace everything from the first ``{`` to the last ``}`` by ``{}``."""
    return F.regexp_replace(text, OUTER_SLOTS, "{}")


def value_tokens(text: Column) -> Column:
    """The contents of the space-free ``{...}`` slots, in order."""
    return F.regexp_extract_all(text, F.lit(VALUE_SLOT_CONTENT), 1)


def numeric_tokens(tokens: Column) -> Column:
    """The tokens that read as decimal numbers once commas are removed, as doubles."""
    cleaned = F.transform(tokens, lambda t: F.regexp_replace(t, ",", ""))
    numeric = F.filter(cleaned, lambda t: t.rlike(DECIMAL_NUMBER))
    return F.transform(numeric, lambda t: t.cast("double"))


def count_occurrences(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal``; null stays null."""
    import re

    return F.regexp_count(text, F.lit(re.escape(literal)))


def strip_reporter_prefix(reporter: Column) -> Column:
    """Remove the first ``NNNNN - `` from a reporter name, leaving the rest as is."""
    return F.regexp_replace(reporter, r"(?s)^(.*?)" + REPORTER_PREFIX, "$1")

