"""Column expressions for tokenizing and normalising free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, keeping duplicates. A code such as P0420 is a single term."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0
    )


def extract_distinct_terms(text: Column | str) -> Column:
    """Return the sorted, distinct terms of a text, so the result is independent of case and word order."""
    return F.sort_array(F.array_distinct(terms(text)))


def parse_part_names(parts_list: Column | str) -> Column:
    """Parse a comma-separated parts list into sorted, distinct, lowercase names. Null gives an empty array."""
    names = F.regexp_extract_all(
        F.lower(F.coalesce(parts_list, F.lit(""))), F.lit("[^, ](?:[^,]*[^, ])?"), 0
    )
    return F.sort_array(F.array_distinct(names))


def normalise_note(note: Column | str) -> Column:
    """Lowercase a note and collapse its whitespace. Return null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(note), r"[ \t\r\n]{2,}|[\t\r\n]", " ")),
        F.lit(""),
    )
