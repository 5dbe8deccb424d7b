"""OCR tests for scanned pages. All scans are synthetic, and some are deliberately noisy or corrupted."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from haulsight.documents.extraction import extract_markdown, extract_text
from haulsight.functions.dot_matrix import (
    GLYPHS,
    REPLACEMENT_CHARACTER,
    read_dot_matrix,
)
from haulsight.functions.pdf import (
    UnreadableDocumentError,
    read_pdf,
    read_pdf_with_scans,
)
from tests.brute_force import words
from tests.builders import make_page_stream, pdf
from tests.comparison import assert_rows_equal, read_table_rows

LINES = ["TEST THE PUMP (P0420).", "LIMIT: 4.5 KPA", "", "".join(GLYPHS)]


def render_lines(lines: list[str], dot: int = 2, margin: int = 7) -> np.ndarray:
    """Render the lines as a bitmap of black dot-matrix text on a white background."""
    dots = np.zeros((12 * len(lines), 6 * max(map(len, lines))), bool)
    for line_index, text in enumerate(lines):
        for char_index, character in enumerate(text):
            for row, bits in enumerate(bytes.fromhex(GLYPHS[character])):
                dots[12 * line_index + row, 6 * char_index : 6 * char_index + 5] = [
                    bit == "1" for bit in f"{bits:05b}"
                ]
    return ~np.pad(dots.repeat(dot, axis=0).repeat(dot, axis=1), margin)


def make_pdf_with_scanned_page(
    text_pages: list[bytes], pixels: np.ndarray, truncate_at: int | None = None
) -> bytes:
    """Build a PDF with the given text pages followed by one scanned page."""
    stream = zlib.compress(np.packbits(pixels, axis=1).tobytes())[:truncate_at]
    header = (
        b"/Subtype /Image /Height %d /Width %d /BitsPerComponent 1 /Filter /FlateDecode"
        % pixels.shape
    )
    image = b"99 0 obj\n<< %s /Length %d >>\nstream\n%s\nendstream\nendobj\n" % (
        header,
        len(stream),
        stream,
    )
    pdf_bytes = pdf([*text_pages, b"/Im1 Do"])
    pdf_bytes = pdf_bytes.replace(
        b"/Contents", b"/Resources << /XObject << /Im1 99 0 R >> >> /Contents", 1
    )
    return pdf_bytes.replace(b"xref\n", image + b"xref\n", 1)


@pytest.mark.parametrize("dot, margin", [(1, 0), (1, 9), (2, 7), (3, 20), (5, 2)])
def test_ocr_is_robust_to_scale_offset_and_noise(dot, margin):
    pixels = render_lines(LINES, dot, margin)
    pixels ^= np.random.default_rng(dot).random(pixels.shape) < 0.001 * dot
    assert read_dot_matrix(pixels) == read_dot_matrix(~pixels) == LINES


def test_ocr_marks_unreadable_glyphs_and_ignores_non_text_images():
    smudged = render_lines(["REPLACE THE PUMP"], dot=1, margin=0)
    smudged[:7, :5] = False
    assert read_dot_matrix(smudged) == [f"{REPLACEMENT_CHARACTER}EPLACE THE PUMP"]
    noise = np.random.default_rng(0).random((200, 200)) < 0.4
    bar = np.pad(np.ones((3, 90), bool), 20)
    for pixels in (noise, bar, np.ones((50, 50), bool), np.zeros((1, 1), bool)):
        assert read_dot_matrix(pixels) == []


def test_layout_mode_reads_scans_and_counts_unreadable_pages(spark):
    text_pages = [make_page_stream(("Guide", 18), "Some body text.")]
    scan = render_lines([*LINES[:3], "ITEM  LIMIT", "PUMP  5 KPA"])
    scan_markdown = "TEST THE PUMP (P0420).\nLIMIT: 4.5 KPA\n\n| ITEM | LIMIT |\n| --- | --- |\n| PUMP | 5 KPA |"
    contents = {
        "mixed": make_pdf_with_scanned_page(text_pages, scan),
        "scan": make_pdf_with_scanned_page([], scan),
        "damaged": make_pdf_with_scanned_page(text_pages, scan, 30),
    }
    files_df = spark.createDataFrame(
        contents.items(), "relative_path string, content binary"
    )
    assert_rows_equal(
        extract_markdown(files_df).select(
            "relative_path", "markdown_text", "page_count", "pages_without_text"
        ),
        [
            ("mixed", f"# Guide\nSome body text.\n{scan_markdown}", 2, 0),
            ("scan", scan_markdown, 1, 0),
            ("damaged", "# Guide\nSome body text.", 2, 1),
        ],
    )
    assert extract_text(files_df).where("extracted_text LIKE '%PUMP%'").isEmpty()


def test_sample_scan_words_match_text_layer_vocabulary(data_dir):
    files = read_table_rows(data_dir, "layout_documents") + read_table_rows(
        data_dir, "staged_documents"
    )
    text_layer_words = set()
    file_ids_by_ocr_word = defaultdict(set)
    for file_id, content in enumerate({file["file_bytes"] for file in files}):
        try:
            pages = zip(read_pdf(content), read_pdf_with_scans(content))
        except UnreadableDocumentError:
            continue
        for text_layer, page_with_ocr in pages:
            text = " ".join(span[0] for span in page_with_ocr)
            if text_layer:
                assert page_with_ocr == text_layer
                text_layer_words.update(words(text))
            else:
                assert REPLACEMENT_CHARACTER not in text
                for word in filter(str.isalpha, words(text)):
                    file_ids_by_ocr_word[word].add(file_id)
    # A proper name may be unique to one file, but a wrong glyph would misspell the same word in several files.
    recurring_words = {
        word for word, file_ids in file_ids_by_ocr_word.items() if len(file_ids) > 1
    }
    assert len(recurring_words) > 100 and recurring_words <= text_layer_words
