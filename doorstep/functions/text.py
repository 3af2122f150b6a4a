"""Cleaning and normalization of ids, free text and boolean flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, as_column

WHITE_SPACE = " \t\n\v\f\r"

_QUOTED_ITEM = r"""(?:'[^']*'|"[^"]*")"""
_LIST_LITERAL = rf"^\s*\[\s*(?:{_QUOTED_ITEM}\s*(?:,\s*{_QUOTED_ITEM}\s*)*+)?\]\s*\z"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty. Tabs are not trimmed."""
    return empty_to_null(F.trim(text))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of ``pattern``, or null if there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, trim surrounding spaces, then collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(F.trim(F.lower(text)), r"\s+", " ")


def extract_postal_digits(text: ColumnOrName) -> Column:
    """Extract the digits of a postal code without padding: ``CEP 01310-100`` becomes ``01310100``."""
    return F.regexp_replace(text, r"\D", "")


def tolerant_bool(text: ColumnOrName) -> Column:
    """Parse ``true``/``1`` and ``false``/``0``, ignoring case and surrounding spaces. Other values yield null."""
    return regexp_extract_or_null(text, r"(?i)^ *(true|false|1|0) *\z").cast("boolean")


def is_list_literal(text: ColumnOrName) -> Column:
    """Check whether the text is a bracketed, comma-separated list of quoted strings. Never returns null."""
    return F.coalesce(F.rlike(text, F.lit(_LIST_LITERAL)), F.lit(False))


def list_literal_to_set(text: ColumnOrName) -> Column:
    """Parse a literal like ``['POOL', "GYM"]`` into a sorted, deduplicated array, which is empty for other input."""
    items = F.regexp_extract_all(text, F.lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return F.when(
        is_list_literal(text), F.sort_array(F.array_distinct(items))
    ).otherwise(F.array())


def hash_columns(*columns: ColumnOrName) -> Column:
    """Compute a 16-byte hash of the given columns, distinguishing null from the empty string."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)


def digest(text: ColumnOrName) -> Column:
    """Hash an id of any length to a 16-byte shuffle key. Null stays null."""
    return F.unhex(F.substring(F.sha2(as_column(text).cast("string"), 256), 1, 32))
