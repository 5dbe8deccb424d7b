"""Parse the tables in Markdown documents into queryable rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extract_table_cells(raw_text_df: DataFrame) -> DataFrame:
    """Return one row per body cell of every pipe table in `(relative_path, model_number, extracted_text)`.

    A table consists of a header row, a delimiter row of hyphens, and the pipe rows up to the next header, delimiter or
    non-table line. `table_index`, `row_index` and `column_index` are zero-based. `column_name` is the matching header
    cell, if any, and `section_heading` is the nearest preceding heading. Windows are partitioned by document.
    """
    line = F.col("line")
    line_number = F.col("number")
    cells = F.col("cells")
    doc_window = Window.partitionBy("relative_path").orderBy("number")
    is_pipe_line = line.startswith("|") & line.endswith("|") & (line != "|")
    is_delimiter = line.rlike(r"^(?:\| *+:?-++:? *+)++\|\z")
    precedes_delimiter = (
        F.lead(F.when(is_delimiter, line_number))
        .over(doc_window)
        .eqNullSafe(line_number + 1)
    )
    lines_df = (
        raw_text_df.select(
            "relative_path",
            "model_number",
            F.posexplode_outer(F.split("extracted_text", r"\r?\n")).alias(
                "number", "line"
            ),
        )
        .where(is_pipe_line | line.startswith("#"))
        .withColumn(
            "cells",
            F.transform(
                F.split(F.substring(line, 2, F.length(line) - 2), r"\|"),
                lambda c: F.trim(c),
            ),
        )
        .withColumn("is_header", is_pipe_line & ~is_delimiter & precedes_delimiter)
        .withColumn(
            "plain_lines", F.count_if(is_pipe_line & ~is_delimiter).over(doc_window)
        )
    )
    last_header = F.last(
        F.when(F.col("is_header"), F.struct(line_number, "plain_lines", cells)),
        ignorenulls=True,
    )
    last_heading = F.last(
        F.when(line.startswith("#"), F.trim(F.regexp_replace(line, "^#+", ""))),
        ignorenulls=True,
    )
    row_index = line_number - F.col("header.number") - 2
    # A line is in the table body if it and every line between it and the delimiter row are non-delimiter pipe rows.
    is_body = (row_index >= 0) & (
        F.col("plain_lines") - F.col("header.plain_lines") == row_index + 1
    )
    return (
        lines_df.withColumn("header", last_header.over(doc_window))
        .withColumn("section_heading", last_heading.over(doc_window))
        .withColumn(
            "table_index", (F.count_if("is_header").over(doc_window) - 1).cast("int")
        )
        .where(is_body)
        .select("*", F.posexplode(cells).alias("column_index", "cell_text"))
        .select(
            "relative_path",
            "model_number",
            "table_index",
            row_index.alias("row_index"),
            "column_index",
            "section_heading",
            F.get("header.cells", "column_index").alias("column_name"),
            "cell_text",
        )
    )
