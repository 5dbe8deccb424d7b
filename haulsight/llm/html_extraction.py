"""Extract the main text of web pages using per-host consensus on content paths.

Scoring a page in isolation is unreliable: a long unmarked teaser can outscore a short article. Pages on the same host
share a few templates, so each page votes for the paths of its top-scoring containers, Spark aggregates the votes by
host, and a second pass extracts the text using each host's consensus paths.
"""

from collections.abc import Sequence
from operator import attrgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.llm.html_outline import Element, parse_outline
from haulsight.llm.rows import clean_text, unpack_rows, left_join_lookup
from haulsight.llm.urls import extract_host
from haulsight.operators.joins import skew_join
from haulsight.session import materialize

# Unnamed containers scoring below this fraction of the top score for their path are excluded from the article.
_SIBLING_SCORE_RATIO = 0.25

# Maximum number of top-scoring containers that a page's vote is split across.
_MAX_VOTE_CANDIDATES = 3


def find_consensus_paths(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return `(host, paths)` with the paths that get at least `min_share` of a host's votes in `pages(url, html)`.

    Paths are sorted by votes, descending. A host has at most `1 / min_share` of them, and each needs votes from at
    least `min_pages` pages. A path with identical text on all those pages is boilerplate, and its votes are discarded.
    Pages without a host are ignored.
    """
    vote_type = pa.list_(
        pa.struct(
            [("path", pa.string()), ("share", pa.float64()), ("checksum", pa.int64())]
        )
    )

    @F.arrow_udf("array<struct<path: string, share: double, checksum: bigint>>")
    def compute_votes(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_path_votes(html.as_py()) for html in html_batch], vote_type
        )

    pages_with_host = pages.select(
        extract_host("url").alias("host"), clean_text("html").alias("html")
    ).where(F.col("host") != "")
    # Sum as decimals so that totals are independent of row order and near-ties resolve deterministically.
    path_votes = materialize(
        pages_with_host.select("host", F.inline_outer(compute_votes("html")))
        .groupBy("host", "path")
        .agg(
            F.sum(F.col("share").cast("decimal(13, 12)")).alias("votes"),
            (F.count("*") >= min_pages).alias("is_common"),
            (F.min("checksum") < F.max("checksum")).alias("varies"),
        )
        .where(F.col("varies") | ~F.col("is_common"))
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    meets_min_share = F.col("votes") >= min_share * F.col("all_votes")
    consensus_paths = skew_join(
        path_votes.where("is_common"), host_totals, ["host"]
    ).where(meets_min_share)
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))[
        "path"
    ]
    return consensus_paths.groupBy("host").agg(ranked_paths.alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the main `text`, its source `content_path` and a `by_consensus` flag to every row of `pages(url, html)`.

    The text comes from the host's first consensus path present in the page (see `find_consensus_paths`), falling back
    to the page's top-scoring container. Pass `paths` to reuse the consensus paths from an earlier crawl. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed, character
    references are decoded, and block boundaries and whitespace are collapsed to single spaces. The headline is kept,
    even when it is in the article's own header or just before the article.

    Null HTML, or HTML without an article, gives an empty string. Duplicate rows each vote and are each extracted.
    Existing columns with the same names as the output columns are overwritten.
    """
    result_type = pa.struct(
        [
            ("text", pa.string()),
            ("content_path", pa.string()),
            ("by_consensus", pa.bool_()),
        ]
    )

    @F.arrow_udf("text string, content_path string, by_consensus boolean")
    def extract(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(html.as_py(), host_paths.as_py() or ())
                for html, host_paths in zip(html_batch, paths_batch)
            ],
            result_type,
        )

    joined_df = left_join_lookup(
        pages,
        find_consensus_paths(pages) if paths is None else paths,
        host=extract_host("url"),
    )
    joined_df = joined_df.withColumn("found", extract(clean_text("row.html"), "paths"))
    return unpack_rows(
        joined_df, {field.name: F.col("found")[field.name] for field in result_type}
    )


def _compute_path_votes(html: str) -> list[tuple[str, float, int]]:
    """Split one vote by squared score among the top non-overlapping containers, as `(path, share, text checksum)`."""
    outline, candidates = parse_outline(html), []
    for element in sorted(outline.containers, key=attrgetter("score"), reverse=True):
        if len(candidates) == _MAX_VOTE_CANDIDATES or element.score <= 0:
            break
        if all(
            element.is_apart_from(candidate) and element.path != candidate.path
            for candidate in candidates
        ):
            candidates.append(element)
    total_weight = sum(element.score**2 for element in candidates)
    return [
        (
            element.path,
            element.score**2 / total_weight,
            crc32(outline.text(element).encode()),
        )
        for element in candidates
    ]


def _extract_page_text(
    html: str, consensus_paths: Sequence[str]
) -> tuple[str, str, bool]:
    outline = parse_outline(html)
    page_paths = {element.path for element in outline.containers}
    path = next((path for path in consensus_paths if path in page_paths), None)
    by_consensus = path is not None
    if not by_consensus:
        path = _select_best_container(outline.containers).path
    # An article can span containers with the same path. Unnamed ones may be layout columns, so filter them by score.
    matching_containers = [
        element for element in outline.containers if element.path == path
    ]
    min_score = _SIBLING_SCORE_RATIO * _select_best_container(matching_containers).score
    article_containers = (
        element
        for element in matching_containers
        if element.is_named or element.score >= min_score
    )
    return outline.text(*article_containers), path or "/", by_consensus


def _select_best_container(containers: Sequence[Element]) -> Element:
    """Return the highest-scoring container, breaking ties in favour of the innermost and earliest."""
    return max(containers, key=attrgetter("score"))
