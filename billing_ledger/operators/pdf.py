"""Bulk PDF statements: one paginated A4 PDF per invoice, built on executors.

Statement text is assembled with column expressions; only the final byte
layout of each PDF runs in Python, one Arrow batch of invoices at a time.
Long lines wrap by the widths of their characters. The standard Helvetica font has
no rupee sign, so amounts print with 'INR'; other characters it lacks print as '?',
and the exact text goes with them, for searching, copying and reading aloud.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from billing_ledger.operators.documents import statement_text

# The PDF builder ships to executors by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_WIDTH = 595  # A4 in points
PAGE_HEIGHT = 842
FONT_SIZE = 11
LEADING = 16
LEFT = 56
TOP = 800
BOTTOM = 56
LINES_PER_PAGE = (TOP - BOTTOM) // LEADING + 1

_PDF_OUT = StructType(
    [
        StructField("invoice_id", StringType()),
        StructField("file_name", StringType()),
        StructField("pdf", BinaryType()),
    ]
)


def escape_pdf_text(text: str) -> str:
    """Escape a string for a PDF literal: backslash first, then parentheses."""
    return text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")


# Widths of Helvetica's printable ASCII characters, from space on, in thousandths of the font size.
WIDTHS = [
    278, 278, 355, 556, 556, 889, 667, 191, 333, 333, 389, 584, 278, 333, 278, 278,
    556, 556, 556, 556, 556, 556, 556, 556, 556, 556, 278, 278, 584, 584, 584, 556,
    1015, 667, 667, 722, 722, 667, 611, 778, 722, 278, 500, 667, 556, 833, 722, 778,
    667, 778, 722, 667, 611, 722, 667, 944, 667, 667, 611, 278, 278, 278, 469, 556,
    333, 556, 556, 500, 556, 556, 278, 556, 556, 222, 222, 500, 222, 833, 556, 556,
    556, 556, 333, 500, 278, 556, 500, 722, 500, 500, 500, 334, 260, 334, 584,
]


def text_width(text: str) -> float:
    """The printed width in points. Accented letters are as wide as plain ones; for
    others that aren't ASCII the widest character's width is a safe guess."""
    plain = (ord(unicodedata.normalize("NFD", c)[0]) - 32 for c in text)
    return sum(WIDTHS[k] if 0 <= k < len(WIDTHS) else max(WIDTHS) for k in plain) * FONT_SIZE / 1000


def wrap(line: str) -> list[str]:
    """The line in pieces that fit the page, cut after spaces where there are any; together they are the line."""
    room = PAGE_WIDTH - 2 * LEFT
    pieces = [""]
    for word in re.findall(r"[^ ]* ?", line):
        if pieces[-1] and text_width(pieces[-1] + word.rstrip(" ")) > room:
            pieces.append("")
        if text_width(word.rstrip(" ")) <= room:
            pieces[-1] += word
            continue
        for c in word:
            if pieces[-1] and text_width(pieces[-1] + c) > room:
                pieces.append("")
            pieces[-1] += c
    return pieces


def _show(piece: str) -> str:
    """The operators that print a piece, with its exact text where the font lacks characters."""
    printed = piece.encode("cp1252", errors="replace").decode("latin-1")
    show = f"({escape_pdf_text(printed)}) Tj T*"
    if "?" not in printed or printed.count("?") == piece.count("?"):
        return show
    exact = piece.encode("utf-16-be").hex().upper()
    return f"/Span << /ActualText <FEFF{exact}> >> BDC {show} EMC"


def render_pdf(lines: list[str]) -> bytes:
    """A minimal valid PDF: one Helvetica text page per LINES_PER_PAGE printed lines."""
    lines = [piece for line in lines for piece in wrap(line)]
    pages = [lines[i : i + LINES_PER_PAGE] for i in range(0, len(lines), LINES_PER_PAGE)] or [[]]
    objects: list[bytes] = []
    n_pages = len(pages)
    # object numbers: 1 catalog, 2 pages, 3 font, then (page, content) pairs
    kids = " ".join(f"{4 + 2 * i} 0 R" for i in range(n_pages))
    objects.append(b"<< /Type /Catalog /Pages 2 0 R >>")
    objects.append(f"<< /Type /Pages /Kids [{kids}] /Count {n_pages} >>".encode())
    objects.append(b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")
    for i, page in enumerate(pages):
        ops = [f"BT /F1 {FONT_SIZE} Tf {LEADING} TL {LEFT} {TOP} Td"]
        for line in page:
            ops.append(_show(line))
        ops.append("ET")
        stream = "\n".join(ops).encode("latin-1")
        objects.append(
            (
                f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}] "
                f"/Resources << /Font << /F1 3 0 R >> >> /Contents {5 + 2 * i} 0 R >>"
            ).encode()
        )
        objects.append(b"<< /Length " + str(len(stream)).encode() + b" >>\nstream\n" + stream + b"\nendstream")
    out = bytearray(b"%PDF-1.4\n")
    offsets = []
    for num, body in enumerate(objects, start=1):
        offsets.append(len(out))
        out += f"{num} 0 obj\n".encode() + body + b"\nendobj\n"
    xref = len(out)
    out += f"xref\n0 {len(objects) + 1}\n".encode()
    out += b"0000000000 65535 f \n"
    for off in offsets:
        out += f"{off:010d} 00000 n \n".encode()
    out += f"trailer\n<< /Size {len(objects) + 1} /Root 1 0 R >>\nstartxref\n{xref}\n%%EOF\n".encode()
    return bytes(out)


def _render_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        files = [render_pdf(list(lines)) for lines in pdf["lines"]]
        yield pd.DataFrame({"invoice_id": pdf["invoice_id"], "file_name": pdf["file_name"], "pdf": files})


def invoice_pdfs(docs: DataFrame) -> DataFrame:
    """(invoice_id, file_name, pdf bytes) for every invoice document. A file is named
    after its invoice's number, in a folder of its tenant's, as tenants number alike."""
    name = F.concat(F.url_encode("user_id"), F.lit("/"), F.url_encode("invoice_number"), F.lit(".pdf"))
    text = docs.select("invoice_id", name.alias("file_name"), statement_text("INR ").alias("lines"))
    return text.mapInPandas(_render_batches, _PDF_OUT)
