"""Report files written as PDF for the test, in the ways that PDF writers differ, and read back."""

import random
import re
import zlib

import pytest

from panelwright.plans import release
from panelwright.sources.report_pdfs import table_rows

SCHEMA = "path string, jurisdiction string, fy int, start_page int, stop_page int, content binary"
HEADER = ["County Area", *(f"Measure {i}" for i in range(11))]


def literal(text):
    return b"(" + re.sub(rb"([()\\])", rb"\\\1", text.encode("cp1252")) + b")"


def drawing(rows, by_column=False, as_hex=False, one_block=True):
    """A page's content: a rectangle per cell, then the texts; a cell's lines are separated by line feeds."""
    boxes, texts = [], []
    for i, row in enumerate(rows):
        bottom = 500 - 20 * i
        for j, cell in enumerate(row):
            last = j == len(row) - 1
            boxes.append(b"%d %d %d 20 re" % (30 + 50 * j, bottom, 50 * (12 - j) if last else 50))
            for k, line in enumerate(cell.split("\n")):
                if line:
                    shown = b"<" + line.encode("cp1252").hex().encode() + b">" if as_hex else literal(line)
                    texts.append((j if by_column else i, b"1 0 0 1 %.1f %d Tm %s Tj" % (32 + 50 * j, bottom + 14 - 6 * k, shown)))
    title = b"BT /F1 9 Tf 1 0 0 1 30 560 Tm (Outside \\(of\\) the table) Tj ET"
    return b"\n".join([title, *boxes, b"S", b"BT /F1 6 Tf", *(t for _, t in sorted(texts, key=lambda t: t[0])), b"ET"])


def pdf(pages, packed=True, reverse=False):
    """A file of pages; with ``reverse`` the later pages stand first in the file."""
    bodies = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
              2: b"<< /Type /Pages /Count %d /Kids [%s] >>" % (len(pages), b" ".join(b"%d 0 R" % (3 + 2 * i) for i in range(len(pages))))}
    for i, page in enumerate(pages):
        data = zlib.compress(page) if packed else page
        bodies[3 + 2 * i] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * i)
        bodies[4 + 2 * i] = b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(data), b"/Filter /FlateDecode " if packed else b"", data)
    out, offsets = b"%PDF-1.4\n", {}
    for number in sorted(bodies, reverse=reverse):
        offsets[number] = len(out)
        out += b"%d 0 obj\n%s\nendobj\n" % (number, bodies[number])
    table = b"".join(b"%010d 00000 n \n" % offsets[n] for n in sorted(offsets))
    return out + b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(offsets) + 1, table, len(offsets) + 1, len(out))


def county(name, value="1,000"):
    return [name, f"${value}", "$ 2,000", "$3\xa0,000", "n/a", "62.50%", "(12)", "", "10", "20", "1.5%", "x"]


@pytest.mark.parametrize("options", [{}, {"by_column": True}, {"as_hex": True}])
def test_rows_follow_the_rectangles(options):
    rows = [[h.replace(" ", "\n") for h in HEADER], county("Öak (East) \\ re"), county("Elm")[:11]]
    assert table_rows(drawing(rows, **options)) == [HEADER, *rows[1:]]
    assert table_rows(b"") == []


@pytest.fixture()
def files(spark, tables_dir):
    rng = random.Random(1)
    pages = [drawing([HEADER, county("Notes")]), drawing([HEADER, county("Oak"), county("Elm", "7")[:11]]),
             drawing([HEADER, county("Oak"), county("Min"), county("Statewide"), county("Ash", "5")])]
    whole = pdf(pages)
    rows = [("reports/a.pdf", "A", 2020, 2, 3, whole), ("reports/b.pdf", "B", 2021, 3, 3, pdf(pages, packed=False, reverse=True)),
            ("reports/cut.pdf", "B", 2022, 1, 3, whole[:len(whole) // 2]), ("reports/page.pdf", "B", 2023, 1, 3, b"<html>Not found</html>"),
            ("reports/none.pdf", "B", 2024, 7, 9, whole), ("reports/junk.pdf", "B", 2025, 1, 3, b"%PDF-1.4 startxref x %%EOF")]
    rows += rows[:2]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tables_dir}/report_files.parquet")
    return tables_dir
