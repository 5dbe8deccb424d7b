"""Derive document labels from file paths. Matching is case-sensitive and includes directory names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The two document types.
SERVICE_GUIDE = "SERVICE_GUIDE"
WARRANTY_POLICY = "WARRANTY_POLICY"

# File naming conventions. In the LIKE pattern, `_` matches any single character.
PDF_SUFFIX = ".pdf"
POLICY_PATTERN = "%WARRANTY_POLICY%"
POLICY_TITLE = "Warranty Policy"
GUIDE_TITLE_REPLACEMENTS = {"_Service_Guide.pdf": "", "MODEL-": "Model "}
GUIDE_TITLE_SUFFIX = " Service Guide"

# Truck models. If a path contains several, the first in this list takes precedence.
MODEL_NUMBERS = ("T2000", "T4000", "T6000", "T8000", "T9000")

LABEL_COLUMNS = ("document_type", "document_title", "model_number")


def filter_pdfs(files_df: DataFrame) -> DataFrame:
    return files_df.where(F.col("relative_path").endswith(PDF_SUFFIX))


def add_labels(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each file's `relative_path`, the derived `LABEL_COLUMNS` and any `extra_cols`."""
    path = F.col("relative_path")
    is_policy = path.like(POLICY_PATTERN)
    stem = path
    for old, new in GUIDE_TITLE_REPLACEMENTS.items():
        stem = F.replace(stem, F.lit(old), F.lit(new))
    return files_df.select(
        path,
        F.when(is_policy, WARRANTY_POLICY)
        .otherwise(SERVICE_GUIDE)
        .alias("document_type"),
        F.when(is_policy, POLICY_TITLE)
        .otherwise(F.concat(stem, F.lit(GUIDE_TITLE_SUFFIX)))
        .alias("document_title"),
        F.coalesce(
            *(F.when(path.contains(model), model) for model in MODEL_NUMBERS)
        ).alias("model_number"),
        *extra_cols,
    )
