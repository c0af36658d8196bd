"""Lenient URL parsing. Any string is accepted; nulls and strings without ``://`` yield empty components."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
