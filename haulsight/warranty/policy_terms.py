"""Extract warranty policy terms and service guide diagnostic steps from the document library."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.documents.labels import WARRANTY_POLICY
from haulsight.functions.text import extract_distinct_terms, normalise_note
from haulsight.operators.joins import skew_join
from haulsight.operators.windows import first_per_group
from haulsight.warranty.guides import select_guide_chunks

_NUMBER_REGEX = r"(\d+(?:\.\d+)?)"


@dataclass(frozen=True)
class TextPatterns:
    """Regex patterns for policies, guides and technician notes, matched against lower-case, single-spaced text.

    `cover` captures the coverage name, months and miles; `required_tests` a part name; `test_limit` a threshold, its
    unit and the part to replace when it is exceeded; and `reading` the value reported in a note and its optional unit.
    """

    cover: Sequence[str] = (
        r"(\p{L}+) (?:cover|coverage|warranty) (?:runs|lasts|extends|applies|is valid|is limited)(?: for| to)? "
        r"(\d+) months or (\d[\d,]*) miles",
    )
    documentation: str = r"claims without a fault code and technician notes"
    odometer: str = r"altered odometer (?:ends|voids)"
    required_tests: Sequence[str] = (
        r"do not replace the ([^.]+?) unless the test has failed",
        r"(?:test|measure|check|inspect) the ([^.]+?) and compare the reading",
        r"if the value stays above [^,]+, replace the ([^.]+)\.",
    )
    test_limit: str = (
        rf"if the value stays above {_NUMBER_REGEX} ?([^\s,]*), replace the ([^.]+)\."
    )
    test_done: str = r"\b(?:(?<!road )test|tests|tested|measured|reading)\b"
    test_skipped: str = (
        r"\b(?:no|not|without|skipped)(?: a| the| any| been)? (?:test|reading|measure)|\buntested"
    )
    reading: str = (
        rf"\b(?:reading|measured)(?: of)? {_NUMBER_REGEX}(?: ?(ohm|kpa|mv|rpm|psi|bar|v)\b)?"
    )


def select_policy_passages(chunks: DataFrame) -> DataFrame:
    """Return `(relative_path, model, text, passage)` for each policy chunk; a null model means the general policy."""
    return chunks.where(F.col("document_type") == WARRANTY_POLICY).select(
        "relative_path",
        F.col("model_number").alias("model"),
        normalise_note("chunk_text").alias("text"),
        format_citation(F.struct("relative_path", "chunk_index")).alias("passage"),
    )


def extract_coverage_terms(
    policies: DataFrame, patterns: TextPatterns, per: Sequence[str] = ()
) -> DataFrame:
    """Return a `cover(months, miles, passage)` struct per warranty type, model and any extra columns in `per`.

    When terms conflict, the longest coverage is used so that ambiguity is resolved in favour of the claim.
    """
    matches = _extract_pattern_matches(
        policies, patterns.cover, "name", "months", "miles"
    )
    months = F.col("months").try_cast("int")
    miles = F.replace("miles", F.lit(",")).try_cast("bigint")
    coverage = F.struct(months.alias("months"), miles.alias("miles"), "passage").alias(
        "cover"
    )
    coverage_terms = matches.select(
        "model", F.upper("name").alias("warranty_type"), *per, coverage
    )
    longest_first = [F.desc("cover.months"), F.desc("cover.miles"), "cover.passage"]
    return first_per_group(
        coverage_terms, ["model", "warranty_type", *per], longest_first
    )


def extract_diagnostic_steps(
    chunks: DataFrame, faults: DataFrame, patterns: TextPatterns
) -> DataFrame:
    """Return the parts that a guide requires testing before replacement, per `(model, fault_code)` in `faults`.

    A step applies to the fault codes mentioned in its section. The result has `part_name`, `test_passage` and
    `limits`, which holds the lowest replacement threshold for each unit as `(value, unit, passage)`.
    """
    passage = format_citation(F.struct("relative_path", "chunk_index")).alias("passage")
    sections = select_guide_chunks(chunks).select(
        "model", passage, F.explode(F.split("chunk_text", "\n#")).alias("text")
    )
    sections = sections.withColumn("text", normalise_note("text"))
    steps = _extract_pattern_matches(
        sections, patterns.required_tests, "part_name"
    ).unionByName(
        _extract_pattern_matches(
            sections, [patterns.test_limit], "value", "unit", "part_name"
        ),
        allowMissingColumns=True,
    )
    step_terms = steps.withColumn(
        "term", F.explode(extract_distinct_terms("text"))
    ).drop("text")
    fault_codes = faults.select(
        "model", "fault_code", F.lower("fault_code").alias("term")
    ).distinct()
    limit = F.struct(F.col("value").cast("double").alias("value"), "unit", "passage")
    group_keys = ["model", "fault_code", "part_name"]
    return (
        skew_join(step_terms, fault_codes, ["model", "term"])
        .groupBy(*group_keys, "unit")
        .agg(
            F.min("passage").alias("passage"),
            F.min(F.when(F.col("value").isNotNull(), limit)).alias("limit"),
        )
        .groupBy(*group_keys)
        .agg(
            F.min("passage").alias("test_passage"),
            F.collect_list("limit").alias("limits"),
        )
    )


def compute_clause_coverage(
    chunks: DataFrame, patterns: TextPatterns = TextPatterns()
) -> DataFrame:
    """Return each distinct policy sentence, with numbers masked, along with its matching `rule` and first citation.

    A null rule means that claims are not checked against the clause, which indicates a gap in `patterns`.
    """
    rules = {
        "COVER": "|".join(patterns.cover),
        "DOCUMENTATION": patterns.documentation,
        "ODOMETER": patterns.odometer,
    }
    sentences = F.regexp_extract_all(
        "chunk_text", F.lit(r"\p{Lu}(?:[^.\n|#]++|\.(?=\d))*+\."), 0
    )
    clauses = select_policy_passages(
        chunks.withColumn("chunk_text", F.explode(sentences))
    )
    matched_rule = F.coalesce(
        *(F.when(F.col("text").rlike(pattern), name) for name, pattern in rules.items())
    )
    return clauses.groupBy(
        F.regexp_replace("text", r"\d+(?:[.,]\d+)*", "#").alias("clause")
    ).agg(
        F.min(matched_rule).alias("rule"),
        F.count_distinct("relative_path").alias("policy_count"),
        F.min("passage").alias("first_passage"),
    )


def format_citation(chunk: Column) -> Column:
    return F.concat(
        chunk["relative_path"], F.lit("#"), chunk["chunk_index"].cast("string")
    )


def _extract_pattern_matches(
    passages: DataFrame, patterns: Sequence[str], *groups: str
) -> DataFrame:
    """Return one row per pattern match in each passage's `text`, with the capture groups as columns named `groups`."""

    def extract_matches(pattern: str) -> Column:
        captures = (
            F.regexp_extract_all("text", F.lit(pattern), idx).alias(name)
            for idx, name in enumerate(groups, 1)
        )
        return F.arrays_zip(*captures)

    return passages.select("*", F.inline(F.concat(*map(extract_matches, patterns))))
