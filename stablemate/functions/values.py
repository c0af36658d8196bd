"""Parsers for string values in feeds. Values that do not match the expected format become null."""

from stablemate.functions.exact import EXACT_DECIMAL_TYPE, to_seconds

# Accepted formats for feed values.
INTEGER_PATTERN = r"-?[0-9]{1,9}"
DECIMAL_PATTERN = r"-?[0-9]{1,9}(\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    ISO_DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)
LAP_TIME_PATTERN = r"[0-9]{1,9}:[0-9]{1,9}(:[0-9]+)?\.[0-9]{1,9}"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"if({text} RLIKE r'^{pattern}\z', {value}, NULL)"


def whole_number(text: str) -> str:
    """Parse a string as an INT."""
    return _if_matches(text, INTEGER_PATTERN, f"CAST({text} AS INT)")


def parse_decimal(text: str) -> str:
    """Parse a string as a DECIMAL, for values used in further arithmetic."""
    return _if_matches(text, DECIMAL_PATTERN, f"CAST({text} AS {EXACT_DECIMAL_TYPE})")


def decimal_number(text: str) -> str:
    """Parse a string as a DOUBLE. Adding zero normalizes ``-0`` to ``0``."""
    return _if_matches(text, DECIMAL_PATTERN, f"CAST({text} AS DOUBLE) + 0D")


def iso_date(text: str) -> str:
    """Parse ``yyyy-MM-dd`` as a DATE."""
    return _if_matches(text, ISO_DATE_PATTERN, f"try_cast({text} AS DATE)")


def epoch_seconds(text: str) -> str:
    """Parse an ISO timestamp with an explicit UTC offset into integer Unix epoch seconds."""
    return _if_matches(
        text, ISO_TIMESTAMP_PATTERN, f"unix_seconds(try_cast({text} AS TIMESTAMP))"
    )


def lap_millis(text: str) -> str:
    """Parse ``M:SS.mmm`` into milliseconds as a BIGINT.

    The fractional part is read as a millisecond count, so ``1:23.4`` is 83004. A third colon field is ignored.
    """
    minutes = f"substring_index({text}, ':', 1)"
    seconds = _second_field(f"substring_index({text}, '.', 1)")
    millis = f"substring_index({text}, '.', -1)"
    return _if_matches(
        text,
        LAP_TIME_PATTERN,
        f"60000 * bigint({minutes}) + 1000 * bigint({seconds}) + bigint({millis})",
    )


def lap_seconds_list(lap_times: str) -> str:
    """Parse an array of lap times like :func:`lap_millis`, in seconds, with a fast path when all are ``M:SS.mmm``."""
    joined = f"array_join({lap_times}, ',', '?')"
    is_fixed_width = (
        f"octet_length({joined}) = 9 * array_size({lap_times}) - 1 "
        rf"AND concat({joined}, ',') RLIKE r'^(?:[0-9]:[0-9][0-9]\.[0-9][0-9][0-9],)*+\z'"
    )
    digits = f"CAST(split(replace(replace({joined}, ':'), '.'), ',') AS ARRAY<INT>)"
    fast_path = f"transform({digits}, mssfff -> {to_seconds('60000 * (mssfff DIV 100000) + mssfff % 100000')})"
    return f"if({is_fixed_width}, {fast_path}, transform({lap_times}, text -> {to_seconds(lap_millis('text'))}))"


def stop_seconds(text: str) -> str:
    """Parse ``SS.mmm`` or ``M:SS.mmm`` into seconds as a DOUBLE. Extra colon-separated fields are ignored."""
    minutes = parse_decimal(f"substring_index({text}, ':', 1)")
    seconds = parse_decimal(_second_field(text))
    return f"if(contains({text}, ':'), double(60 * {minutes} + {seconds}), {decimal_number(text)})"


def _second_field(text: str) -> str:
    return f"substring_index(substring_index({text}, ':', 2), ':', -1)"
