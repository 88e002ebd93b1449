"""Spark column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.coalesce(
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)), F.lit("")
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2), F.lit(""))
