import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.documents.chunking import explode_chunks
from haulsight.documents.extraction import (
    extract_markdown,
    extract_text,
    extract_text_from_parser_responses,
)
from haulsight.documents.labels import add_labels, filter_pdfs
from haulsight.documents.library import (
    CHUNKED_TEXT,
    SAMPLE_QUESTION,
    search_staged_documents,
)
from haulsight.documents.tables import extract_table_cells
from haulsight.functions.pdf import UnreadableDocumentError, read_pdf
from haulsight.functions.splitting import (
    MARKDOWN_BOUNDARIES,
    PLAIN_BOUNDARIES,
    iter_chunk_spans,
)
from haulsight.plans import basics, documents, streams
from tests.awkward_data import write_dataset
from tests.brute_force import rank_by_bm25, chunk_markdown, extract_pdf_text, words
from tests.builders import (
    make_page_stream,
    pdf,
    make_positioned_page_stream,
    make_table_df,
    write_files,
)
from tests.comparison import assert_rows_equal, read_table_rows


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(folder):
    files = read_table_rows(folder, "staged_documents")
    return {
        file["relative_path"]: extract_pdf_text(file["file_bytes"])
        for file in files
        if file["relative_path"].endswith(".pdf")
    }


def _make_files_df(spark, **contents):
    return spark.createDataFrame(
        contents.items(), "relative_path string, content binary"
    )


def test_derives_labels_from_full_relative_path(spark):
    expected = [
        (
            "MODEL-T4000_Service_Guide.pdf",
            "SERVICE_GUIDE",
            "Model T4000 Service Guide",
            "T4000",
        ),
        ("WARRANTY_POLICY.pdf", "WARRANTY_POLICY", "Warranty Policy", None),
        ("WARRANTY-POLICY_T2000.pdf", "WARRANTY_POLICY", "Warranty Policy", "T2000"),
        ("T9000_T2000.pdf", "SERVICE_GUIDE", "T9000_T2000.pdf Service Guide", "T2000"),
        (
            "old/MODEL-T6000_Service_Guide.pdf",
            "SERVICE_GUIDE",
            "old/Model T6000 Service Guide",
            "T6000",
        ),
    ]
    paths = [row[:1] for row in expected] + [("guide.PDF",), ("notes.txt",)]
    assert_rows_equal(
        add_labels(filter_pdfs(spark.createDataFrame(paths, "relative_path string"))),
        expected,
    )


@pytest.mark.parametrize("compress", [False, True])
def test_returns_pages_in_reading_order(compress):
    lines = ["(a) \\ 90 °C – €", "", "  endstream endobj trailer /Encrypt "]
    pages = read_pdf(
        pdf(
            [
                make_page_stream(("Title", 16)),
                make_page_stream(),
                make_page_stream(*lines),
            ],
            compress,
        )
    )
    assert pages == [
        [("Title", 16, 0, 0)],
        [],
        [(line, 10, 0, -10 * line_index) for line_index, line in enumerate(lines)],
    ]


def test_parses_all_text_showing_operators():
    content = (
        b"% (a comment) Tj\n/F1 9.5 Tf (nested (brackets) \\(\\n\\101\\\n) Tj <48 69 2> Tj [(k]) -20 <65> (rn)] TJ "
        b"(next) ' /Span << /Alt (unseen) >> BDC BI /W 1 ID (pixels) Tj EI 1 2 (last) \""
    )
    (text_runs,) = read_pdf(pdf([content]))
    assert [run[:2] for run in text_runs] == [
        (text, 9.5)
        for text in ("nested (brackets) (\nA", "Hi ", "k]ern", "next", "last")
    ]


def test_tracks_text_position_and_converts_wide_gaps_to_spaces():
    content = (
        b"BT /F1 5 Tf 2 0 0 2 50 700 Tm [(oxy)20(gen)-333(sensor)] TJ 10 -7 TD (a) Tj T* (b) Tj ET "
        b"BT 3 TL 1.5 2 Td (c) ' ET"
    )
    assert read_pdf(pdf([content])) == [
        [
            ("oxygen sensor", 10, 50, 700),
            ("a", 10, 70, 686),
            ("b", 10, 70, 672),
            ("c", 5, 1.5, -1),
        ]
    ]


def test_rejects_pdf_exceeding_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr("haulsight.functions.pdf.MAX_INFLATED_BYTES", 1000)
    with pytest.raises(UnreadableDocumentError, match="too large"):
        read_pdf(pdf([b" " * 600] * 2, compress=True))


# These files are intentionally corrupted.
@pytest.mark.parametrize(
    "reason, content",
    {
        "empty": b"",
        "not a PDF": b"<html></html>",
        "cut short": pdf([make_page_stream("%%EOF")])[:-7],
        "encrypted": pdf([make_page_stream("x")], trailer=b"/Encrypt 7 0 R"),
        "damaged": pdf([make_page_stream("x")], compress=True).replace(
            b"stream\nx", b"stream\n?"
        ),
        "loops": pdf([make_page_stream("x")]).replace(b"[3 0 R]", b"[2 0 R]"),
        "glyph codes": pdf([b"<0036> Tj"]).replace(
            b"/Type /Page ", b"/Font << /F1 << /Subtype /Type0 >> >> "
        ),
        "not supported": pdf([make_page_stream("x")], compress=True).replace(
            b"Flate", b"LZW"
        ),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_unreadable_files_raise_error_with_reason(reason, content):
    with pytest.raises(UnreadableDocumentError, match=reason):
        read_pdf(content)


def test_supports_custom_reader_and_captures_its_errors(spark):
    def reader(content):
        return [[(str(1 // len(content)), 10.0)]]

    extracted_df = extract_text(_make_files_df(spark, good=b"x", bad=b""), reader)
    assert_rows_equal(
        extracted_df.selectExpr("relative_path", "extracted_text", "error IS NULL"),
        [("good", "1", True), ("bad", None, False)],
    )


def test_extracts_text_from_staged_pdfs(spark, folder, texts):
    raw_text_df = documents.raw_text_build(spark, folder).selectExpr(
        "relative_path", "extracted_text", "error IS NOT NULL"
    )
    assert_rows_equal(
        raw_text_df, [(path, text, text is None) for path, text in texts.items()]
    )


def test_extracts_text_regardless_of_file_name(spark, folder):
    expected = [
        (file["relative_path"], extract_pdf_text(file["file_bytes"]))
        for file in read_table_rows(folder, "staged_documents")
    ]
    assert_rows_equal(documents.document_extract(spark, folder).drop("error"), expected)


def test_converts_layout_to_markdown(spark):
    first_page = make_page_stream(
        ("Guide", 16), "", ("Limits", 12), "Item    Limit", "a|b     5 kPa"
    )
    last_page = make_page_stream(
        "pump    7 kPa",
        "",
        "1. A step that is longer than all the headings.",
        "• a point",
        "Two  spaces are no table.",
    )
    expected_markdown = (
        "# Guide\n\n## Limits\n| Item | Limit |\n| --- | --- |\n| a\\|b | 5 kPa |\n| pump | 7 kPa |\n\n"
        "1. A step that is longer than all the headings.\n- a point\nTwo  spaces are no table."
    )
    result_df = extract_markdown(
        _make_files_df(
            spark,
            guide=pdf([first_page, make_page_stream(), last_page]),
            scan=pdf([make_page_stream()]),
            empty=b"",
        )
    )
    assert_rows_equal(
        result_df.select(
            "relative_path", "markdown_text", "page_count", "pages_without_text"
        ),
        [
            ("guide", expected_markdown, 3, 1),
            ("scan", None, 1, 1),
            ("empty", None, None, None),
        ],
    )


def test_sorts_positioned_text_in_reading_order_and_detects_tables(spark):
    positioned_page = make_positioned_page_stream(
        (280, 40, "Page 1"),
        (200, 685, "5 kPa"),
        (40, 700, "Item"),
        (40, 685, "pump"),
        (200, 700, "Limit"),
    )
    result_df = extract_markdown(
        _make_files_df(
            spark,
            guide=pdf(
                [
                    positioned_page,
                    make_positioned_page_stream((40, 9, "End"), (40, 20, " ")),
                ]
            ),
        )
    )
    assert (
        result_df.first().markdown_text
        == "| Item | Limit |\n| --- | --- |\n| pump | 5 kPa |\nPage 1\n\nEnd"
    )
    unpositioned_df = extract_markdown(
        _make_files_df(spark, scan=b""),
        lambda content: [[("second", 9.0), ("first", 9.0)]],
    )
    assert unpositioned_df.first().markdown_text == "second\nfirst"


def test_layout_search_ranks_markdown_chunks_from_both_source_tables(spark, folder):
    chunks = {
        (row.relative_path, index, row.source_table): text
        for row in documents.document_layout_extract(spark, folder).collect()
        for index, text in enumerate(chunk_markdown(row.markdown_text))
    }
    queries = read_table_rows(folder, "search_queries")[:30]
    expected = [
        (query["query_id"], rank, key[2], *key[:2], chunks[key], score)
        for query in queries
        for rank, (key, score) in enumerate(
            rank_by_bm25(chunks, query["query_text"]), 1
        )
        if rank <= (3 if query["max_hits"] is None else query["max_hits"])
    ]
    hits_df = documents.layout_search_from_files(spark, folder).drop(
        "document_title", "model_number"
    )
    assert_rows_equal(
        hits_df.where(hits_df.query_id.isin([query["query_id"] for query in queries])),
        expected,
    )


def test_table_cells_include_section_heading_and_column_name(spark):
    text = "| none |\n|-|\n## Limits \n| Item | Limit |\r\n|:--|--:|\n| pump ||x|\n| Kit |\n|---|\n| K1 |\n\n| stray |"
    raw_text_df = spark.createDataFrame(
        [("a.pdf", "T2000", text)], ["relative_path", "model_number", "extracted_text"]
    )
    assert_rows_equal(
        extract_table_cells(raw_text_df).drop("relative_path", "model_number"),
        [
            (1, 0, 0, "Limits", "Item", "pump"),
            (1, 0, 1, "Limits", "Limit", ""),
            (1, 0, 2, "Limits", None, "x"),
            (2, 0, 0, "Limits", "Kit", "K1"),
        ],
    )


def test_content_exceeding_spark_json_parser_limit_is_fully_chunked(spark):
    responses_df = spark.range(1).selectExpr(
        "'a.pdf' AS relative_path",
        """concat('{"metadata": {"pageCount": 9}, "content": "', repeat('words ', int(id) + 3500000), 'end"}')
            AS parser_output""",
    )
    chunks_df = explode_chunks(
        extract_text_from_parser_responses(responses_df),
        "extracted_text",
        MARKDOWN_BOUNDARIES,
    )
    assert_rows_equal(
        chunks_df.selectExpr("max(start_offset + length(chunk_text))"), [(21_000_003,)]
    )


def test_json_queries_validate_input_consistently(spark, tmp_path):
    long_key = "n" * 60_000
    responses = {
        "junk": '{"content": "a"} junk',
        "twice": '{"content": "a", "content": "b"}',
        "oversize": json.dumps(
            {"content": "c", "metadata": {"pageCount": 2}, long_key: 1}
        ),
        "cut": '{"content": "' + long_key,
    }
    rows = [
        {"relative_path": path, "parser_output": text}
        for path, text in responses.items()
    ]
    dataset_dir = write_dataset(tmp_path, {"parsed_documents": rows})
    joined_df = basics.parse_json(spark, dataset_dir).join(
        basics.variant_to_string(spark, dataset_dir), "relative_path"
    )
    joined_df = joined_df.join(basics.json_member(spark, dataset_dir), "relative_path")
    assert_rows_equal(
        joined_df.select("relative_path", "members", "content", "page_count"),
        [
            ("junk", None, None, None),
            ("twice", ["content"], "b", None),
            ("oversize", ["content", "metadata", long_key], "c", 2),
            ("cut", None, None, None),
        ],
    )


def test_markdown_preserves_all_words_in_order(spark, folder, texts):
    rows = (
        documents.document_layout_extract(spark, folder)
        .where("source_table = 'staged_documents'")
        .collect()
    )
    assert {row.relative_path: words(row.markdown_text) for row in rows} == {
        path: words(text) for path, text in texts.items()
    }


def test_extracts_only_string_content_from_valid_json(spark):
    expected_by_response = {
        '{"content": " a\\n\\ud83d\\ude9a ", "x": 1, "x": 2}': " a\n🚚 ",
        '{"content": ""}': "",
        '{"content": "a"} and more': None,
        '{"content": "a", "pages": NaN}': None,
        '{"content": ["a"]}': None,
    }
    responses_df = make_table_df(
        spark,
        "parsed_documents",
        [
            {"relative_path": f"{response}.pdf", "parser_output": response}
            for response in expected_by_response
        ],
    )
    extracted_df = extract_text_from_parser_responses(responses_df).select(
        "relative_path", "extracted_text"
    )
    assert_rows_equal(
        extracted_df,
        [(f"{response}.pdf", text) for response, text in expected_by_response.items()],
    )


@pytest.mark.parametrize(
    "text, boundaries, spans",
    [
        ("", PLAIN_BOUNDARIES, []),
        ("x" * 1500, PLAIN_BOUNDARIES, [(0, 1500)]),
        ("x" * 1501, PLAIN_BOUNDARIES, [(0, 1500), (1300, 1501)]),
        (
            "x" * 899 + "\n#" + "y" * 400 + "\n\n" + "z" * 697,
            MARKDOWN_BOUNDARIES,
            [(0, 900), (900, 2000)],
        ),
        (
            "x" * 899 + "\n#" + "y" * 400 + "\n\n" + "z" * 697,
            PLAIN_BOUNDARIES,
            [(0, 1303), (1302, 2000)],
        ),
        ("x" * 749 + " " + "y" * 800, PLAIN_BOUNDARIES, [(0, 1500), (1300, 1550)]),
    ],
    ids=["empty", "fits", "no boundary", "heading", "blank line", "boundary too early"],
)
def test_splits_chunks_at_highest_priority_boundary(text, boundaries, spans):
    assert list(iter_chunk_spans(text, boundaries, 1500, 200)) == spans


@settings(deadline=None, database=None)
@given(st.text("ab \n#🚚", min_size=1, max_size=200), st.integers(1, 30), st.data())
def test_chunks_cover_text_within_size_and_overlap_limits(text, size, data):
    overlap = data.draw(st.integers(0, size - 1))
    spans = list(iter_chunk_spans(text, MARKDOWN_BOUNDARIES, size, overlap))
    assert (spans[0][0], spans[-1][1]) == (0, len(text))
    assert all(0 < end - start <= size for start, end in spans)
    assert all(
        start < next_start and 0 <= end - next_start <= overlap
        for (start, end), (next_start, _) in pairwise(spans)
    )


def test_overlap_must_be_smaller_than_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap"):
        explode_chunks(spark.sql("SELECT 'x' AS text"), "text", size=10, overlap=10)


def test_staged_file_search_matches_reference_bm25_ranking(spark, folder, texts):
    chunks = {
        (path, index): chunk
        for path, text in texts.items()
        for index, chunk in enumerate(chunk_markdown(text))
    }
    expected = [
        (rank, chunks[key])
        for rank, (key, _) in enumerate(rank_by_bm25(chunks, SAMPLE_QUESTION)[:3], 1)
    ]
    assert_rows_equal(
        documents.document_search_from_files(spark, folder).select(
            "hit_rank", "chunk_text"
        ),
        expected,
    )


def test_rerun_overwrites_library(spark, store, tmp_path):
    stage_dir = write_files(
        tmp_path / "stage",
        {
            "MODEL-T2000_Service_Guide.pdf": pdf([make_page_stream("oxygen sensor")]),
            "bad.pdf": b"",
        },
    )
    for _ in range(2):
        assert_rows_equal(
            search_staged_documents(spark, stage_dir, store.root),
            [(1, "oxygen sensor", "Model T2000 Service Guide", "T2000")],
        )
        assert store.read(CHUNKED_TEXT).count() == 1


def test_streaming_ingest_indexes_all_staged_pdfs(spark, folder, texts):
    expected = [
        (
            path,
            None if text is None else len(text),
            len(chunks),
            sum(len(words(chunk)) for chunk in chunks),
        )
        for path, text in texts.items()
        for chunks in [chunk_markdown(text)]
    ]
    assert_rows_equal(
        streams.document_ingest_stream(spark, folder).drop(
            "document_type", "model_number"
        ),
        expected,
    )
