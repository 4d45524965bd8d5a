"""Parse and format text and numbers for source files and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windtally.functions.numbers import finite_or_null

PADDING = " \t\r"

# Spark's cast validates the number syntax, but also accepts "1d", "NaN" and hexadecimal literals.
_ONLY_NUMBER_CHARACTERS = r"^[0-9eE+\-. \t\r]++\z"

_MAX_EXACT_DOUBLE_INT = 2.0**53
_BIGINT_RANGE = 2.0**63


def trim(text: Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends."""
    return F.btrim(text, F.lit(PADDING))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty after trimming."""
    return ~text.rlike(f"[^{PADDING}]")


def split_lines(content: Column) -> Column:
    """Split UTF-8 content on line feeds."""
    return F.split(content.cast("string"), "\n")


def non_blank_lines(content: Column) -> Column:
    """Split content with ``split_lines`` and drop blank lines."""
    return F.filter(split_lines(content), lambda line: ~is_blank(line))


def to_number(text: Column, decimal_comma: bool = False) -> Column:
    """Parse decimal or scientific notation as a double, returning null if invalid or non-finite."""
    if decimal_comma:
        text = F.replace(text, F.lit(","), F.lit("."))
    return finite_or_null(
        F.when(text.rlike(_ONLY_NUMBER_CHARACTERS), text).try_cast("double")
    )


def to_exact_integer(number: Column, text: Column, data_type: str) -> Column:
    """Cast ``number`` to the integer type ``data_type``, or null if fractional or out of range.

    ``text`` is the string that ``number`` was parsed from. It supplies the exact digits of IDs
    that exceed double precision.
    """
    int_value = F.when(number == F.rint(number), number).try_cast(data_type)
    if data_type != "bigint":
        return int_value
    decimal = trim(text).try_cast("decimal(38,18)")
    use_decimal = (
        F.abs(number).between(_MAX_EXACT_DOUBLE_INT, _BIGINT_RANGE) & text.isNotNull()
    )
    return F.when(
        use_decimal, F.when(decimal % 1 == 0, decimal).try_cast(data_type)
    ).otherwise(int_value)


def plain_number(value: Column) -> Column:
    """Format a double losslessly without scientific notation, returning null for NaN."""
    text = finite_or_null(value).cast("string")
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    dot_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -dot_pos), digits)
    padded = F.rpad(digits, F.greatest(dot_pos + 1, F.length(digits)), "0")
    expanded = F.when(dot_pos <= 0, fraction).otherwise(
        F.overlay(padded, F.lit("."), dot_pos + 1, 0)
    )
    sign = F.when(value < 0, "-").otherwise("")
    # Spark uses scientific notation only outside this range.
    is_plain = (value == 0) | ((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7))
    return F.when(is_plain, text).otherwise(F.concat(sign, expanded))


def format_decimals(value: Column, places: int) -> Column:
    """Format a value with exactly ``places`` decimal places, preserving nulls."""
    overflow_fallback = F.when(
        value.isNotNull(), F.format_string(f"%.{places}f", value)
    )
    return F.coalesce(
        value.try_cast(f"decimal(18,{places})").cast("string"), overflow_fallback
    )


def escape_csv_field(text: Column) -> Column:
    """Escape text as a CSV field, quoting it where needed. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def uri_to_path(uri: Column) -> Column:
    """Percent-decode a file URI, preserving plus signs instead of decoding them as spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
