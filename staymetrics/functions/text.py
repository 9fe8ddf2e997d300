"""Helpers for raw source strings, which may be padded, blank or inconsistently spelled.

Expressions applied to every column of every table are built as SQL strings. A whole projection
then needs a single JVM call, whereas each ``Column`` operation takes about a dozen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any character except space and the ASCII control characters below it.
_NON_BLANK_CHAR = r"[^\x00-\x20]"

# Lowercase string values treated as true.
TRUE_SPELLINGS = ("t", "true", "y", "yes", "1")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so any source header can be referenced safely."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_to_null(expr: str) -> str:
    """Build SQL to trim spaces and control characters, giving null if the result is empty.

    Regex is slow, so a fast path checks the first and last bytes. Most values need no trimming.
    """
    is_trimmed = f"{expr} >= '!' AND substring(binary({expr}), -1) > X'20'"
    trimmed = (
        f"regexp_extract({expr}, r'(?s){_NON_BLANK_CHAR}(?:.*{_NON_BLANK_CHAR})?', 0)"
    )
    return f"CASE WHEN {is_trimmed} THEN {expr} WHEN {expr} RLIKE r'{_NON_BLANK_CHAR}' THEN {trimmed} END"


def has_text(expr: str) -> str:
    """Build a SQL predicate for a non-blank string. A first-byte check usually avoids the regex."""
    return (
        f"({expr} IS NOT NULL AND ({expr} >= '!' OR {expr} RLIKE r'{_NON_BLANK_CHAR}'))"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Build SQL for a comma-separated string of names whose condition is true, empty if none."""
    cases = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(cases)})"


def is_true(flag: Column | str) -> Column:
    """Check whether a trimmed string flag is one of ``TRUE_SPELLINGS`` (case-insensitive)."""
    return F.lower(flag).isin(*TRUE_SPELLINGS)
