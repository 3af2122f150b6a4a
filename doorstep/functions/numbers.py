"""Numeric parsing for inconsistently formatted strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.frames import ColumnOrName, as_column
from doorstep.functions.text import WHITE_SPACE, empty_to_null, regexp_extract_or_null

_DECIMAL_COMMA = r"^(?:\d+|\d{1,3}(?:\.\d{3})++),\d{1,2}\z"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def digits_to_double(text: ColumnOrName) -> Column:
    """Parse a double from the digits and dots in a string: ``R$ 1500.50`` becomes 1500.5 and ``[70]`` becomes 70.

    Signs and commas are stripped, so ``R$ 1.234,56`` becomes 1.23456; use :func:`decimal_comma_to_double` instead.
    """
    return empty_to_null(F.regexp_replace(text, r"[^0-9.]", "")).try_cast("double")


def decimal_comma_to_double(text: ColumnOrName) -> Column:
    """Parse like :func:`digits_to_double`, but also support decimal commas, as in ``1.234,56``."""
    amount = F.regexp_replace(text, r"[^0-9.,]", "")
    with_decimal_point = F.translate(amount, ",.", ".").try_cast("double")
    return F.when(amount.rlike(_DECIMAL_COMMA), with_decimal_point).otherwise(
        digits_to_double(text)
    )


def truncate_to_int(text: ColumnOrName) -> Column:
    """Truncate a decimal string toward zero: ``2.7`` becomes 2. Invalid input and 32-bit overflow yield null."""
    # Parse only the first decimal place; more digits could round the double up to the next integer.
    return (
        regexp_extract_or_null(text, r"^\s*([+-]?(?:\d++\.?\d?|\.\d))\d*\s*\z")
        .cast("double")
        .try_cast("int")
    )


def clean_number_text(text: ColumnOrName) -> Column:
    """Remove all whitespace and replace commas with dots, returning null if the result is empty."""
    return empty_to_null(F.translate(text, "," + WHITE_SPACE, "."))


def parse_lenient_integer(text: ColumnOrName, target: str = "int") -> Column:
    """Parse an integer from a string that may contain extra whitespace or a decimal comma.

    ``int`` rounds decimals to the nearest integer, half away from zero, and clamps them to the 32-bit range.
    ``bigint`` accepts only integers that fit in 64 bits. Any other input yields null.
    """
    if target not in ("int", "bigint"):
        raise ValueError(f"target must be 'int' or 'bigint', not {target!r}")
    cleaned = clean_number_text(text)
    if target == "bigint":
        return regexp_extract_or_null(cleaned, r"^([+-]?\d+)\z").try_cast("bigint")
    # One decimal place determines the rounding; more digits could round the double up to the .5 boundary.
    decimal = F.regexp_extract(cleaned, r"^([+-]?(?:\d*+\.\d|\d++))\d*\z", 1)
    clamped = F.least(
        F.greatest(decimal.cast("double"), F.lit(_INT_MIN)), F.lit(_INT_MAX)
    )
    return F.when(decimal != "", F.round(clamped).cast("int"))


def number_or_zero(value: ColumnOrName) -> Column:
    """Cast to double, replacing null, NaN and unparseable values with 0."""
    zero = F.lit(0.0)
    return F.nanvl(F.coalesce(as_column(value).try_cast("double"), zero), zero)


def quantize(value: ColumnOrName, decimals: int) -> Column:
    """Convert a double to integer units of ``10 ** -decimals``, so floating-point error cannot break ties."""
    return F.floor(as_column(value) * 10.0**decimals + 0.5)
