"""Expressions over names and codes. Functions ending in ``_sql`` return SQL strings for views."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_sql(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recode_sql(column: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that applies ``mapping``. Unmapped values become null."""
    cases = (
        f"WHEN {literal_sql(old)} THEN {literal_sql(new)}"
        for old, new in mapping.items()
    )
    return f"CASE `{column}` {' '.join(cases)} END"


def integer_sql(column: str) -> str:
    """Build SQL that strictly parses a string as a 32-bit integer, returning null if invalid.

    Only a sign, ASCII digits and surrounding spaces are allowed; a plain cast would also accept
    tabs and line breaks. A four-byte string that parses to 1000 or more must be four digits, so
    typical years take a fast path that skips the regex.
    """
    quoted_col = f"`{column}`"
    cast_expr = f"try_cast({quoted_col} AS INT)"
    is_four_digits = f"octet_length({quoted_col}) = 4 AND {quoted_col} <= '9999' AND {cast_expr} >= 1000"
    return rf"CASE WHEN {is_four_digits} OR {quoted_col} RLIKE r'\A *[+-]?[0-9]+ *\z' THEN {cast_expr} END"


def full_match(text_col: str, pattern: str) -> Column:
    """Match the entire string against ``pattern``. Unlike ``$``, rejects a trailing newline."""
    return F.col(text_col).rlike(rf"\A(?:{pattern})\z")


def normalize_nfd(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD) to a string.

    Spark has no built-in function for this but bundles ICU, which is called only for non-ASCII text.
    """
    nfd = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), nfd).otherwise(text)


def normalize_name(name_col: str) -> Column:
    """Uppercase and trim a name and strip its accents, preserving Œ, Ø and punctuation."""
    return F.trim(
        F.upper(F.regexp_replace(normalize_nfd(F.col(name_col)), r"\p{Mn}", ""))
    )


def normalize_initial(name_col: str) -> Column:
    """Return a name's uppercase, unaccented initial, or ``_`` if the name is null or empty."""
    initial = F.upper(F.substring(normalize_nfd(F.substring(name_col, 1, 1)), 1, 1))
    return F.when(F.col(name_col) != "", initial).otherwise("_")
