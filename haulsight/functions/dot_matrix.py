"""OCR for upright scans of dot-matrix printouts, by template matching each character cell to the printer's glyphs."""

import numpy as np

GLYPH_WIDTH, GLYPH_HEIGHT = 5, 7
CELL_WIDTH = GLYPH_WIDTH + 1

# The common 5 x 7 font (uppercase letters, digits and punctuation): one byte per row of dots, top to bottom.
GLYPHS = {
    "A": "0E11111F111111",
    "B": "1E11111E11111E",
    "C": "0E11101010110E",
    "D": "1E11111111111E",
    "E": "1F10101E10101F",
    "F": "1F10101E101010",
    "G": "0E11101711110F",
    "H": "1111111F111111",
    "I": "0E04040404040E",
    "J": "0702020202120C",
    "K": "11121418141211",
    "L": "1010101010101F",
    "M": "111B1515111111",
    "N": "11111915131111",
    "O": "0E11111111110E",
    "P": "1E11111E101010",
    "Q": "0E11111115120D",
    "R": "1E11111E141211",
    "S": "0F10100E01011E",
    "T": "1F040404040404",
    "U": "1111111111110E",
    "V": "11111111110A04",
    "W": "1111111515150A",
    "X": "11110A040A1111",
    "Y": "1111110A040404",
    "Z": "1F01020408101F",
    "0": "0E11131519110E",
    "1": "040C040404040E",
    "2": "0E11010204081F",
    "3": "1F02040201110E",
    "4": "02060A121F0202",
    "5": "1F101E0101110E",
    "6": "0608101E11110E",
    "7": "1F010204080808",
    "8": "0E11110E11110E",
    "9": "0E11110F01020C",
    " ": "00000000000000",
    ".": "00000000000C0C",
    ",": "000000000C0408",
    ":": "000C0C000C0C00",
    ";": "000C0C000C0408",
    "(": "02040808080402",
    ")": "08040202020408",
    "-": "0000001F000000",
    "/": "00010204081000",
    "%": "18190204081303",
    "+": "0004041F040400",
    "=": "00001F001F0000",
    "?": "0E110102040004",
    "$": "040F140E051E04",
}
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# A cell is illegible if its Hamming distance to every glyph exceeds the first threshold. A page whose share of
# illegible cells reaches the second is not treated as a printout.
_MAX_WRONG_DOTS, _MAX_ILLEGIBLE_SHARE = 3, 0.2

_GLYPH_CHARACTERS = np.array(list(GLYPHS))
_GLYPH_ROWS = np.frombuffer(bytes.fromhex("".join(GLYPHS.values())), np.uint8)
_GLYPH_BITMAPS = (
    np.unpackbits(_GLYPH_ROWS[:, None], axis=1)[:, -GLYPH_WIDTH:]
    .reshape(len(GLYPHS), -1)
    .astype(bool)
)


def read_dot_matrix(pixels: np.ndarray) -> list[str]:
    """Return the text lines of a binary page image from top to bottom, with an empty line between paragraphs.

    A dot may be any whole number of pixels wide, and the less frequent colour is treated as the foreground. Speckle
    noise is ignored. Blank pages, pictures and other fonts return no lines.
    """
    dots = _downsample_to_dots(pixels != (pixels.mean() > 0.5))
    gap_offset = np.argmin(
        [dots[:, column::CELL_WIDTH].sum() for column in range(CELL_WIDTH)]
    )
    dots = np.pad(dots, ((0, GLYPH_HEIGHT), (CELL_WIDTH - 1 - gap_offset, CELL_WIDTH)))
    lines = {
        top: text
        for top in _find_line_tops(dots)
        if (text := _recognise_line(dots[top : top + GLYPH_HEIGHT]))
    }
    non_space_chars = "".join(lines.values()).replace(" ", "")
    if non_space_chars.count(REPLACEMENT_CHARACTER) >= _MAX_ILLEGIBLE_SHARE * len(
        non_space_chars
    ):
        return []
    line_spacings = np.diff(list(lines))
    line_breaks = np.where(
        line_spacings >= 1.5 * line_spacings.min(initial=len(dots)), "\n\n", "\n"
    )
    return "".join(
        text + end for text, end in zip(lines.values(), [*line_breaks, ""])
    ).split("\n")


def _downsample_to_dots(mask: np.ndarray) -> np.ndarray:
    """Downsample pixels to dots by majority vote. Most strokes are vertical, so the modal run length is one dot."""
    x_edges, y_edges = (
        np.nonzero(np.diff(mask, axis=axis, prepend=False, append=False))[axis]
        for axis in (1, 0)
    )
    dot_size = np.bincount(x_edges[1::2] - x_edges[::2], minlength=1).argmax() or 1
    left, top = (
        np.bincount(edges % dot_size, minlength=1).argmax()
        for edges in (x_edges, y_edges)
    )
    rows = (mask.shape[0] - top) // dot_size
    columns = (mask.shape[1] - left) // dot_size
    blocks = mask[
        top : top + rows * dot_size, left : left + columns * dot_size
    ].reshape(rows, dot_size, columns, dot_size)
    return blocks.sum(axis=(1, 3), dtype=np.uint32) > dot_size * dot_size // 2


def _find_line_tops(dots: np.ndarray) -> list[int]:
    """Return each line's top row, by greedily selecting the non-overlapping glyph-height bands with the most dots."""
    dot_counts = np.convolve(dots.sum(axis=1), np.ones(GLYPH_HEIGHT, int), "valid")
    tops, is_candidate = [], dot_counts > 0
    for top in np.argsort(-dot_counts, kind="stable").tolist():
        if is_candidate[top]:
            tops.append(top)
            is_candidate[max(top - GLYPH_HEIGHT + 1, 0) : top + GLYPH_HEIGHT] = False
    return sorted(tops)


def _recognise_line(band: np.ndarray) -> str:
    num_cells = band.shape[1] // CELL_WIDTH
    cells = band[:, : num_cells * CELL_WIDTH].reshape(
        GLYPH_HEIGHT, num_cells, CELL_WIDTH
    )[:, :, :GLYPH_WIDTH]
    distances = (cells.swapaxes(0, 1).reshape(num_cells, 1, -1) != _GLYPH_BITMAPS).sum(
        axis=2
    )
    return "".join(
        np.where(
            distances.min(axis=1) <= _MAX_WRONG_DOTS,
            _GLYPH_CHARACTERS[distances.argmin(axis=1)],
            REPLACEMENT_CHARACTER,
        )
    ).strip()
