"""Expressions that format numbers for reports and prompts, and parse numbers from strings."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

MISSING = "N/A"

_DIGITS = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"([eE][+-]?[0-9]++)"
_NUMBER = rf"^{_DIGITS}{_EXPONENT}?\z"
_SCIENTIFIC = rf"^{_DIGITS}{_EXPONENT}\z"
_PLAIN_WHOLE_NUMBER = r"^[+-]?[0-9]++(\.0*+)?\z"


def percent(rate: str) -> str:
    """Format ``0.667`` as ``66.7%``, preserving nulls."""
    return _format_number("%.1f%%", f"({rate} * 100)")


def one_decimal(number: str) -> str:
    """Format ``40`` as ``40.0``, preserving nulls."""
    return _format_number("%.1f", number)


def three_decimals(number: str) -> str:
    """Format ``0.12345`` as ``0.123``, preserving nulls."""
    return _format_number("%.3f", number)


def signed(number: str) -> str:
    """Format ``3`` as ``+3.0`` and zero as ``+0.0``, preserving nulls."""
    return _format_number("%+.1f", number)


def _format_number(pattern: str, number: str) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({number} is null, null, format_string('{pattern}', {number} + 0D))"


_FORMATTERS = {
    "": lambda column: f"string({column})",
    "percent": percent,
    "one_decimal": one_decimal,
    "three_decimals": three_decimals,
    "signed": signed,
}


def render_template(template: str) -> Column:
    """Fill each ``{column}`` or ``{column:style}`` in ``template``, rendering nulls as ``N/A``.

    Values are concatenated, never parsed as a format string, so they may contain braces or percent
    signs.
    """
    parts = []
    for literal, column, style, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(expr(f"coalesce({_FORMATTERS[style](column)}, '{MISSING}')"))
    return concat(*parts)


def whole_number(text: str) -> str:
    """Parse ``12``, ``12.0`` or ``1.2e1`` as bigint; null for fractions, padding and other text."""
    decimal_value = f"try_cast({text} as decimal(38, 19))"
    is_integer = (
        f"{decimal_value} % 1 = 0 and try_cast({text} as double) = {decimal_value}"
    )
    return (
        f"case when {text} rlike r'{_PLAIN_WHOLE_NUMBER}'"
        f" then try_cast(substring_index({text}, '.', 1) as bigint)"
        f" when {text} rlike r'{_SCIENTIFIC}' and {is_integer} then try_cast({decimal_value} as bigint) end"
    )


def finite_number(text: str) -> str:
    """Parse a decimal number as a double; null for NaN, infinities, padding and other text."""
    number = f"try_cast({text} as double)"
    return f"if({text} rlike r'{_NUMBER}' and abs({number}) < double('inf'), {number}, null)"
