"""The parts of a URL, as built-in expressions that accept any text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case, and all other characters as they are."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def extract_host(url: Column | str) -> Column:
    """What follows the first `://` up to a `/`, `?` or `#`, with A to Z in lower case; empty for null or no `://`."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to a `?` or `#`; empty for null or no `://`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))
