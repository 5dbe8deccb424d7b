"""Extract the text layer of simple PDF files, with optional OCR for scanned pages.

Supports files with a classic trailer, uncompressed or Flate content streams and WinAnsi text. For other PDFs, pass
the extraction jobs a different parser with the same signature as `read_pdf`.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import regex

from haulsight.functions.dot_matrix import read_dot_matrix

# (text, font size, x, y), where x and y are the start of the baseline, measured from the bottom left of the page.
# OCR lines have text only; the other fields are None.
TextFragment = tuple[str, float | None, float | None, float | None]
Page = list[TextFragment]

# Limit on a file's decompressed content streams, so that a decompression bomb cannot exhaust a worker's memory.
MAX_INFLATED_BYTES = 256 << 20

# Scans with more pixels than this (about two letter pages at 600 DPI) are skipped and produce no text.
MAX_SCAN_PIXELS = 64 << 20

# Minimum glyph offset treated as a space, in thousandths of the font size. Smaller offsets are kerning.
_WORD_GAP_THRESHOLD = 150

_OBJECT_PATTERN = regex.compile(
    rb"\b(\d+)\s+\d+\s+obj\b(.*?)(?:\bendobj\b|\b(stream)\r?\n)", regex.DOTALL
)
_REFERENCE_PATTERN = rb"(\d+)\s+\d+\s+R"
_STRING_PATTERN = rb"(?P<literal>\((?:[^\\()]++|\\.|(?&literal))*+\))|<[0-9A-Fa-f\s]*>"
_NUMBER_PATTERN = rb"[-+]?(?:\d++\.?\d*+|\.\d++)"
_TEXT_TOKEN_PATTERN = regex.compile(
    rb"%s|%s" % (_STRING_PATTERN, _NUMBER_PATTERN), regex.DOTALL
)
_CONTENT_PATTERN = regex.compile(
    rb"""
      (?P<operand>(?P<string>%s) | \[(?:[^\[\](<]++|(?&string))*+\]) \s* (?P<show>Tj|TJ|'|")?
    | (?P<numbers>(?:%s\s++)++) (?P<operator>T[fdDmL])? | (?P<operator>T\*|\bBT\b)
    | \bBI\s.*?\sID\s.*?\sEI(?!\S)  # an inline image, whose bytes could look like text
    | %%[^\r\n]*
    """ % (_STRING_PATTERN, _NUMBER_PATTERN),
    regex.DOTALL | regex.VERBOSE,
)
_ESCAPE_PATTERN = regex.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", regex.DOTALL)
_CONTROL_CHARACTERS = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


class UnreadableDocumentError(ValueError):
    """Raised when text cannot be extracted from a file."""


def read_pdf_with_scans(data: bytes) -> list[Page]:
    """Run `read_pdf` with OCR enabled for scanned dot-matrix printouts."""
    return read_pdf(data, read_dot_matrix)


def read_pdf(
    data: bytes, recognise: Callable[[np.ndarray], list[str]] | None = None
) -> list[Page]:
    """Return the pages in reading order, each as a list of text fragments in drawing order.

    Pages without a text layer fall back to running the `recognise` OCR function, if given, on their 1-bit images.
    """
    if not data:
        raise UnreadableDocumentError("the file is empty")
    if not data.startswith(b"%PDF-"):
        raise UnreadableDocumentError("the file is not a PDF")
    if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise UnreadableDocumentError("the file is cut short")
    _, has_trailer, trailer = data.rpartition(b"trailer")
    if not has_trailer:
        raise UnreadableDocumentError("the file has no classic trailer")
    if b"/Encrypt" in trailer:
        raise UnreadableDocumentError("the file is encrypted")
    headers, streams = _parse_objects(data)
    if any(
        regex.search(rb"/Subtype\s*/Type[03]\b|/Differences\b", header)
        for header in headers.values()
    ):
        raise UnreadableDocumentError(
            "fonts with their own glyph codes are not supported"
        )
    try:
        catalog = headers[_parse_references(trailer, b"Root")[0]]
        page_ids = list(
            _iter_page_object_ids(
                headers, _parse_references(catalog, b"Pages")[0], set()
            )
        )
        contents, remaining_bytes = [], MAX_INFLATED_BYTES
        for page_id in page_ids:
            contents.append([])
            for object_id in _parse_references(headers[page_id], b"Contents"):
                contents[-1].append(
                    _decode_stream(
                        headers[object_id], streams[object_id], remaining_bytes
                    )
                )
                remaining_bytes -= len(contents[-1][-1])
        pages = [
            list(_iter_text_fragments(b"\n".join(page_streams)))
            for page_streams in contents
        ]
    except (LookupError, zlib.error) as exc:
        raise UnreadableDocumentError(f"the file is damaged ({exc!r})") from exc
    for page_id, fragments in zip(page_ids, pages):
        if recognise and not fragments:
            fragments += (
                (line, None, None, None)
                for image in _iter_scanned_images(headers, streams, page_id)
                for line in recognise(image)
            )
    return pages


def _parse_objects(data: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """Return the object dictionaries and raw streams, keyed by object ID. Later definitions override earlier ones."""
    headers, streams, position = {}, {}, 0
    while object_match := _OBJECT_PATTERN.search(data, position):
        object_id = int(object_match[1])
        position = object_match.end()
        headers[object_id] = object_match[2]
        if object_match[3]:
            length_match = regex.search(
                rb"/Length\s+(\d++)(?!\s+\d+\s+R)", object_match[2]
            )
            end = (
                position + int(length_match[1])
                if length_match
                else max(position, data.find(b"endstream", position))
            )
            streams[object_id], position = data[position:end], end
    return headers, streams


def _parse_references(header: bytes, key: bytes) -> list[int]:
    """Return the IDs of the objects referenced by a dictionary entry."""
    entry = regex.search(rb"/%s\s*(\[[^\]]*\]|%s)" % (key, _REFERENCE_PATTERN), header)
    return (
        [int(object_id) for object_id in regex.findall(_REFERENCE_PATTERN, entry[1])]
        if entry
        else []
    )


def _iter_page_object_ids(
    headers: dict[int, bytes], node_id: int, visited: set[int]
) -> Iterator[int]:
    if node_id in visited:
        raise UnreadableDocumentError("the page tree loops")
    visited.add(node_id)
    if b"/Kids" not in headers[node_id]:
        yield node_id
    for child_id in _parse_references(headers[node_id], b"Kids"):
        yield from _iter_page_object_ids(headers, child_id, visited)


def _decode_stream(header: bytes, stream: bytes, max_bytes: int) -> bytes:
    for encoding in regex.findall(rb"/(\w+)Decode\b", header):
        if encoding != b"Flate":
            raise UnreadableDocumentError(
                f"{encoding.decode()} streams are not supported"
            )
        decompressor = zlib.decompressobj()
        stream = decompressor.decompress(stream, max(max_bytes, 1))
        if not decompressor.eof:
            raise UnreadableDocumentError(
                "the pages are too large"
                if len(stream) >= max_bytes
                else "a page stream is damaged"
            )
    return stream


def _iter_scanned_images(
    headers: dict[int, bytes], streams: dict[int, bytes], page_id: int
) -> Iterator[np.ndarray]:
    """Yield the 1-bit images a page references. Undecodable images are skipped so the other pages are still read."""
    for object_id in map(int, regex.findall(_REFERENCE_PATTERN, headers[page_id])):
        entries = {
            key: int(value)
            for key, value in regex.findall(
                rb"/(\w+)\s+(\d+)", headers.get(object_id, b"")
            )
        }
        width = entries.get(b"Width", 0)
        height = entries.get(b"Height", 0)
        if (
            entries.get(b"BitsPerComponent") == 1
            and 0 < width * height <= MAX_SCAN_PIXELS
        ):
            try:
                packed = np.frombuffer(
                    _decode_stream(
                        headers[object_id], streams[object_id], MAX_SCAN_PIXELS
                    ),
                    np.uint8,
                )
                rows = packed.reshape(height, (width + 7) // 8)
            except (ValueError, LookupError, zlib.error):
                continue
            yield np.unpackbits(rows, axis=1, count=width).view(bool)


def _iter_text_fragments(content: bytes) -> Iterator[TextFragment]:
    """Yield fragments by interpreting an unrotated page's text operators. Drawing text does not advance the position."""
    font_size = leading = x = y = 0.0
    scale = 1.0
    for token in _CONTENT_PATTERN.finditer(content):
        operator = b"T*" if token["show"] in (b"'", b'"') else token["operator"]
        match operator, [float(number) for number in (token["numbers"] or b"").split()]:
            case b"Tf", [*_, font_size]:
                pass
            case b"TL", [*_, leading]:
                pass
            case b"Tm", [*_, scale, x, y]:
                pass
            case b"Td" | b"TD", [*_, dx, dy]:
                x = x + dx * scale
                y = y + dy * scale
                leading = -dy if operator == b"TD" else leading
            case b"T*", _:
                y -= (leading or font_size) * scale
            case b"BT", _:
                x, y, scale = 0.0, 0.0, 1.0
        if token["show"]:
            raw_text = b"".join(
                _decode_text_token(text_match[0])
                for text_match in _TEXT_TOKEN_PATTERN.finditer(token["operand"])
            )
            yield raw_text.decode("cp1252", errors="replace"), abs(
                font_size * scale
            ), x, y


def _decode_text_token(token: bytes) -> bytes:
    """Decode a literal string, a hexadecimal string or a spacing adjustment into text bytes."""
    if token.startswith(b"("):
        return _ESCAPE_PATTERN.sub(
            lambda escape: _unescape(*escape.groups()), token[1:-1]
        )
    if token.startswith(b"<"):
        digits = b"".join(token[1:-1].split()).decode()
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    return b" " if -float(token) >= _WORD_GAP_THRESHOLD else b""


def _unescape(octal: bytes | None, character: bytes | None) -> bytes:
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else _CONTROL_CHARACTERS.get(character, character or b"")
    )
