"""Deterministic arithmetic, unaffected by row order or floating-point error.

Sums and rounded means determine verdicts and feed prompt hashes, so they are computed on decimals or
integer milliseconds. Rounding is half away from zero.
"""

EXACT_DECIMAL_TYPE = "DECIMAL(27, 15)"


def to_exact_decimal(value: str) -> str:
    """Cast a DOUBLE back to the decimal value it was parsed from."""
    return f"CAST({value} AS {EXACT_DECIMAL_TYPE})"


def exact_sum(value: str) -> str:
    """Sum values as decimals and return a DOUBLE, or null if there are no non-null values."""
    return f"double(sum({to_exact_decimal(value)}))"


def exact_difference(left: str, right: str) -> str:
    """Compute ``left - right`` with decimal arithmetic and return a DOUBLE."""
    return f"double({to_exact_decimal(left)} - {to_exact_decimal(right)})"


def rounded_mean(value: str, scale: int) -> str:
    """Average the non-null values and return a DOUBLE rounded to ``scale`` decimal places."""
    return f"double(round(avg({to_exact_decimal(value)}), {scale}))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two non-negative integers, rounding to the nearest integer."""
    return f"((2 * ({numerator}) + ({denominator})) DIV (2 * ({denominator})))"


def to_millis(seconds: str) -> str:
    """Convert seconds to integer milliseconds."""
    return f"bigint(rint({seconds} * 1000))"


def to_seconds(millis: str) -> str:
    """Convert milliseconds to seconds as a DOUBLE."""
    return f"(({millis}) / 1000D)"
