"""Validate warranty claims against policy terms and service guide procedures, citing the relevant passages.

Terms are extracted from the document library, not hard-coded: a clause is enforced only if a policy states it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import normalise_note, parse_part_names
from haulsight.operators.joins import Lookup, enrich, get_latest_as_of
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize
from haulsight.warranty.claim_checks import find_odometer_rollbacks
from haulsight.warranty.guides import check_part_support
from haulsight.warranty.policy_terms import (
    TextPatterns,
    format_citation,
    extract_coverage_terms,
    extract_diagnostic_steps,
    select_policy_passages,
)
from haulsight.warranty.records import (
    MAX_PLAUSIBLE_MILEAGE,
    filter_claims,
    filter_not_null,
    coalesce_to_false,
    lookup,
    plausible_mileage,
)

# Findings that violate the policy. All other findings only flag the claim for review.
POLICY_VIOLATIONS = ("COVER_EXPIRED", "MILEAGE_EXCEEDED", "ODOMETER_ALTERED")

_CLAIM_COLUMNS = (
    "service_id",
    "chassis_number",
    "service_dealer_id",
    "service_date",
    "warranty_type",
    "fault_code",
)


def evaluate_claim_compliance(
    service: DataFrame,
    vehicles: DataFrame,
    sales: DataFrame,
    chunks: DataFrame,
    editions: DataFrame | None = None,
    patterns: TextPatterns = TextPatterns(),
    max_mileage: int = MAX_PLAUSIBLE_MILEAGE,
) -> DataFrame:
    """Return one row per claim with a `verdict` and an array of `findings`.

    Each finding is a `(finding, passage)` struct, where `passage` is a `path#chunk` citation if one is available.
    The verdict is NOT_COVERED if any finding is in `POLICY_VIOLATIONS`, QUESTIONABLE if there is any other finding,
    UNDETERMINED if the coverage terms, sale date, service date or mileage are missing, and COMPLIANT otherwise.

    A model-specific policy takes precedence over the general one. If `editions(relative_path, effective_date)` is
    given, coverage comes from the latest edition that defines it as of the vehicle's first sale; otherwise the most
    generous terms apply. Mileage below 0 or above `max_mileage` is reported as implausible and treated as missing.
    """
    policies = select_policy_passages(chunks)
    cleaned_service = service.withColumns(
        {"stated_mileage": F.col("mileage"), "mileage": plausible_mileage(max_mileage)}
    )
    rollbacks = find_odometer_rollbacks(cleaned_service).withColumnRenamed(
        "service_date", "rolled_back_on"
    )
    parsed_claims = repartition_small_scan(filter_claims(cleaned_service)).select(
        *_CLAIM_COLUMNS,
        "mileage",
        "stated_mileage",
        parse_part_names("parts_replaced").alias("parts"),
        normalise_note("technician_notes").alias("note"),
    )
    vehicle_lookups = [
        lookup(vehicles, "chassis_number", "model"),
        lookup(sales, "chassis_number", "sale_date"),
        lookup(rollbacks, "chassis_number", "rolled_back_on"),
    ]
    claims = materialize(
        enrich(
            parsed_claims.withColumn("note", _extract_note_features(patterns)),
            vehicle_lookups,
        )
    )
    coverage_lookups = (
        _build_coverage_lookups(policies, patterns)
        if editions is None
        else _build_coverage_lookups_at_sale(policies, patterns, editions, claims)
    )
    evaluated = enrich(
        claims, [*coverage_lookups, _build_guide_lookup(chunks, claims, patterns)]
    )
    evaluated = evaluated.withColumn("cover", F.coalesce("cover", "general_cover"))
    evaluated = evaluated.withColumn("findings", _build_findings(policies, patterns))
    null_checks = (
        F.col(name).isNull()
        for name in ("cover", "sale_date", "service_date", "mileage")
    )
    verdict = (
        F.when(
            F.arrays_overlap("findings.finding", F.lit(list(POLICY_VIOLATIONS))),
            "NOT_COVERED",
        )
        .when(F.size("findings") > 0, "QUESTIONABLE")
        .when(F.greatest(*null_checks), "UNDETERMINED")
        .otherwise("COMPLIANT")
    )
    return evaluated.select(
        *_CLAIM_COLUMNS,
        "model",
        verdict.alias("verdict"),
        "findings",
        F.col("cover.months").alias("cover_months"),
        F.col("cover.miles").alias("cover_miles"),
        F.col("cover.passage").alias("policy_passage"),
        "guide_passage",
    )


def _extract_note_features(patterns: TextPatterns) -> Column:
    """Extract the note features used by the rules so the text is never shuffled. Return null for a null note."""
    note = F.col("note")
    features = F.struct(
        F.exists("parts", lambda part: note.contains(part)).alias("names_a_part"),
        (note.rlike(patterns.test_done) & ~note.rlike(patterns.test_skipped)).alias(
            "reports_a_test"
        ),
        F.regexp_extract(note, patterns.reading, 1).try_cast("double").alias("reading"),
        F.regexp_extract(note, patterns.reading, 2).alias("unit"),
    )
    return F.when(note.isNotNull(), features)


def _build_coverage_lookups(
    policies: DataFrame, patterns: TextPatterns
) -> list[Lookup]:
    terms = materialize(extract_coverage_terms(policies, patterns))
    general_terms = terms.where(F.col("model").isNull()).select(
        "warranty_type", F.col("cover").alias("general_cover")
    )
    return [(terms, ["model", "warranty_type"]), (general_terms, ["warranty_type"])]


def _build_coverage_lookups_at_sale(
    policies: DataFrame, patterns: TextPatterns, editions: DataFrame, claims: DataFrame
) -> list[Lookup]:
    effective_dates = filter_not_null(editions, "effective_date").select(
        "relative_path", F.col("effective_date").alias("sale_date")
    )
    terms = materialize(
        extract_coverage_terms(
            policies.join(effective_dates.distinct(), "relative_path"),
            patterns,
            per=["sale_date"],
        )
    )

    def build_as_of_lookup(
        coverage_terms: DataFrame, output_column: str, *key_columns: str
    ) -> Lookup:
        history = coverage_terms.select(
            F.struct(*key_columns).alias("scope"),
            "sale_date",
            F.col("cover").alias(output_column),
        )
        latest = get_latest_as_of(
            claims.withColumn("scope", F.struct(*key_columns)),
            history,
            "scope",
            "sale_date",
        )
        return latest.select("scope.*", "sale_date", output_column), [
            *key_columns,
            "sale_date",
        ]

    general_terms = terms.where(F.col("model").isNull())
    return [
        build_as_of_lookup(terms, "cover", "model", "warranty_type"),
        build_as_of_lookup(general_terms, "general_cover", "warranty_type"),
    ]


def _build_guide_lookup(
    chunks: DataFrame, claims: DataFrame, patterns: TextPatterns
) -> Lookup:
    """Build a lookup of whether the guides support every billed part and which diagnostic tests they require.

    The lookup is keyed by model, fault code and parts list, for faults that the guides cover.
    """
    repair_keys = ["model", "fault_code", "parts"]
    part_keys = ["model", "fault_code", "part_name"]
    repairs = (
        filter_not_null(claims, "model", "fault_code").select(*repair_keys).distinct()
    )
    # An empty part name matches every passage, so a repair without parts still joins to its fault's passage.
    billed_parts = materialize(
        repairs.withColumn("part_name", F.explode_outer("parts")).fillna(
            {"part_name": ""}
        )
    )
    least_supported = F.min(F.struct("is_supported", "passage"))
    guide_checks = (
        enrich(
            billed_parts,
            [
                (check_part_support(chunks, billed_parts), part_keys),
                (extract_diagnostic_steps(chunks, billed_parts, patterns), part_keys),
            ],
        )
        .groupBy(*repair_keys)
        .agg(
            least_supported["is_supported"].alias("parts_supported"),
            format_citation(least_supported["passage"]).alias("guide_passage"),
            F.min("test_passage").alias("test_passage"),
            F.flatten(F.collect_list("limits")).alias("limits"),
        )
    )
    return guide_checks, repair_keys


def _build_findings(policies: DataFrame, patterns: TextPatterns) -> Column:
    def first_matching_passage(clause_pattern: str) -> Column:
        return F.min(F.when(F.col("text").rlike(clause_pattern), F.col("passage")))

    documentation_passage, odometer_passage = policies.agg(
        first_matching_passage(patterns.documentation),
        first_matching_passage(patterns.odometer),
    ).first()
    coverage, guide_passage, note, test_passage = (
        F.col(name) for name in ("cover", "guide_passage", "note", "test_passage")
    )
    was_rolled_back = F.col("model").isNotNull() & (
        F.col("rolled_back_on") <= F.col("service_date")
    )
    # A reading without a unit is compared with the lowest limit in any unit.
    limit = F.array_min(
        F.filter("limits", lambda candidate: note["unit"].isin("", candidate["unit"]))
    )
    rules = {
        "COVER_EXPIRED": (
            F.months_between("service_date", "sale_date") > coverage["months"],
            coverage["passage"],
        ),
        "MILEAGE_EXCEEDED": (F.col("mileage") > coverage["miles"], coverage["passage"]),
        "MILEAGE_IMPLAUSIBLE": (
            F.col("mileage").isNull() & F.col("stated_mileage").isNotNull(),
            None,
        ),
        "ODOMETER_ALTERED": (
            was_rolled_back & F.lit(odometer_passage is not None),
            odometer_passage,
        ),
        "BEFORE_SALE": (
            F.col("service_date") < F.col("sale_date"),
            coverage["passage"],
        ),
        "UNDOCUMENTED": (
            (F.isnull("fault_code") | note.isNull())
            & F.lit(documentation_passage is not None),
            documentation_passage,
        ),
        "PART_NOT_IN_GUIDE": (~F.col("parts_supported"), guide_passage),
        "NOTES_NAME_NO_BILLED_PART": (
            (F.size("parts") > 0) & ~note["names_a_part"],
            guide_passage,
        ),
        "TEST_NOT_RECORDED": (
            test_passage.isNotNull() & ~coalesce_to_false(note["reports_a_test"]),
            test_passage,
        ),
        "READING_WITHIN_LIMIT": (note["reading"] <= limit["value"], limit["passage"]),
    }
    findings = (
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("finding"),
                F.lit(passage).cast("string").alias("passage"),
            ),
        )
        for name, (condition, passage) in rules.items()
    )
    return F.array_compact(F.array(*findings))
