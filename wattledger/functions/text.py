"""SQL expressions for parsing and formatting numbers in spreadsheet text."""

from __future__ import annotations

from wattledger.functions.sql import case_when

# Unicode whitespace and the zero-width no-break space, as escapes valid in both SQL literals and regexes.
WHITE_SPACE = (
    r"\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    r"\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"
)

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def trim_to_null(text: str) -> str:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return f"nullif({strip_whitespace(text)}, '')"


def parse_leading_number(text: str) -> str:
    """Parse the leading decimal number: 12 for ``12abc``, 1 for ``1,250``, null for ``$100``."""
    return f"double(regexp_substr({strip_whitespace(text)}, r'^{_DECIMAL_PATTERN}'))"


def parse_strict_number(text: str) -> str:
    """Parse the entire text as a number, ignoring surrounding spaces. A plain cast would accept ``5F`` and ``NaN``."""
    return rf"IF({text} RLIKE r'^ *{_DECIMAL_PATTERN} *\z', double({text}), NULL)"


def format_plain_decimal(number: str) -> str:
    """Format a double as the shortest decimal that round-trips, without an exponent or trailing ``.0``.

    Typical values are cast directly. Outside 0.001 to 10 million the JVM uses scientific notation and sometimes
    emits an extra digit, so the remaining values use the lowest precision that still round-trips.
    """
    candidates = ", ".join(
        f"format_string('%.{precision}e', abs({number}))"
        for precision in (0, 14, 15, 16)
    )
    exact_candidates = (
        f"filter(array({candidates}), printed -> double(printed) = abs({number}))"
    )
    digits = "rtrim('0', replace(substring_index(printed, 'e', 1), '.'))"
    decimal_pos = "(int(substring_index(printed, 'e', -1)) + 1)"
    fixed_notation = case_when(
        [
            (
                f"{decimal_pos} <= 0",
                f"concat('0.', repeat('0', -{decimal_pos}), {digits})",
            ),
            (
                f"{decimal_pos} >= length({digits})",
                f"rpad({digits}, {decimal_pos}, '0')",
            ),
        ],
        otherwise=f"concat(left({digits}, {decimal_pos}), '.', substr({digits}, {decimal_pos} + 1))",
    )
    return case_when(
        [
            (
                f"{number} IS NULL OR abs({number}) >= double('Infinity')",
                f"string({number})",
            ),
            (
                f"{number} = rint({number}) AND abs({number}) < 1E15D",
                f"string(bigint({number}))",
            ),
            (f"abs({number}) >= 1E-3D AND abs({number}) < 1E7D", f"string({number})"),
        ],
        otherwise=f"concat(IF({number} < 0, '-', ''), transform({exact_candidates}, printed -> {fixed_notation})[0])",
    )
