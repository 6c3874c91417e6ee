"""Table rows of published report files (PDF), read inside Spark tasks.

The reports draw each table cell as a rectangle in which the cell's text begins, so a row is a
line of rectangles, whatever the order in which the texts come.  Files are independent:
each is read by one task, and a damaged one gives a row with an error instead of failing the job.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

ROWS_SCHEMA = "path string, page int, row_no int, cells array<string>, error string"
#: What damaged files raise.
UNREADABLE = (ValueError, LookupError, TypeError, AttributeError, zlib.error, RecursionError)

_NUMBER = rb"([-+]?(?:\d+\.?\d*|\.\d+))\s+"
_STRING = rb"\(((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*)\)"
_DRAWN = re.compile(_NUMBER * 4 + rb"re\b|" + _NUMBER * 2 + rb"Tm\b|" + _STRING + rb"\s*Tj|<([0-9A-Fa-f\s]*)>\s*Tj", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


def _plain(literal: bytes) -> bytes:
    def value(found: re.Match) -> bytes:
        code = found[1]
        return bytes([int(code, 8) & 255]) if code[:1].isdigit() else _ESCAPED.get(code, code)
    return _ESCAPE.sub(value, literal)


class _File:
    """Objects of a file, found through its table of offsets."""

    def __init__(self, data: bytes):
        end = data.rfind(b"startxref")
        if not data.startswith(b"%PDF-") or end < 0 or b"%%EOF" not in data[end:]:
            raise ValueError("not a PDF file, or broken off before its end")
        self.data, self.offsets, self.trailer = data, {}, b""
        at: int | None = int(data[end + 9:].split()[0])
        while at is not None:
            table, _, rest = data[at:].partition(b"trailer")
            trailer = rest.partition(b"startxref")[0]
            self.trailer = self.trailer or trailer
            words = table.split()
            i = 1
            while i + 1 < len(words):
                first, count = int(words[i]), int(words[i + 1])
                for n in range(count):
                    offset, _, kind = words[i + 2 + 3 * n:i + 5 + 3 * n]
                    if kind == b"n":
                        self.offsets.setdefault(first + n, int(offset))
                i += 2 + 3 * count
            before = re.search(rb"/Prev\s+(\d+)", trailer)
            at = int(before[1]) if before and int(before[1]) < at else None

    def find(self, number: int) -> tuple[bytes, bytes]:
        """The dictionary of an object, as text, and its stream."""
        start = self.offsets[number]
        end = re.compile(rb"\bstream\r?\n|\bendobj").search(self.data, start)
        head = self.data[start:end.start()]
        if end[0] == b"endobj":
            return head, b""
        size = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", head)
        length = int(self.find(int(size[1]))[0].split()[3]) if size[2] else int(size[1])
        stream = self.data[end.end():end.end() + length]
        return head, zlib.decompress(stream) if b"/FlateDecode" in head else stream

    @staticmethod
    def links(head: bytes, name: bytes) -> list[int]:
        found = re.search(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", head)
        return [int(x) for x in re.findall(rb"(\d+)\s+\d+\s+R", found[1])] if found else []

    def pages(self, number: int | None = None) -> Iterator[bytes]:
        """The dictionaries of all pages in reading order."""
        if number is None:
            root = self.find(self.links(self.trailer, b"Root")[0])[0]
            number = self.links(root, b"Pages")[0]
        head = self.find(number)[0]
        if re.search(rb"/Kids\b", head):
            for kid in self.links(head, b"Kids"):
                yield from self.pages(kid)
        else:
            yield head


def table_rows(drawing: bytes) -> list[list[str]]:
    """The rows of a page's table from top to bottom; lines of text within a cell are joined by spaces."""
    lines, texts, place = defaultdict(set), [], (0.0, 0.0)
    for found in _DRAWN.finditer(drawing):
        x, y, width, height, left, bottom, literal, code = found.groups()
        if x is not None:
            lines[float(y), float(height)].add(float(x))
        elif left is not None:
            place = float(left), float(bottom)
        else:
            text = _plain(literal) if literal is not None else bytes.fromhex(code.decode())
            texts.append((*place, text.decode("cp1252", "replace")))
    rows = [(y, height, sorted(xs)) for (y, height), xs in sorted(lines.items())]
    cells: dict[tuple[int, int], list[str]] = defaultdict(list)
    bottoms = [row[0] for row in rows]
    for x, y, text in sorted(texts, key=lambda t: (-t[1], t[0])):
        row = bisect_right(bottoms, y) - 1
        if row >= 0 and y < rows[row][0] + rows[row][1] and x >= rows[row][2][0]:
            cells[row, bisect_right(rows[row][2], x) - 1].append(text)
    return [[" ".join(cells[i, j]) for j in range(len(rows[i][2]))] for i in reversed(range(len(rows)))]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for f in files.itertuples(index=False):
            rows = []
            try:
                file = _File(f.content)
                for number, page in enumerate(file.pages(), 1):
                    if f.start_page <= number <= f.stop_page:
                        drawing = b"\n".join(file.find(x)[1] for x in file.links(page, b"Contents"))
                        rows += [(f.path, number, i, cells, None) for i, cells in enumerate(table_rows(drawing))]
            except UNREADABLE as error:
                rows = [(f.path, None, None, None, f"{type(error).__name__}: {error}")]
            table = pd.DataFrame(rows, columns=["path", "page", "row_no", "cells", "error"])
            yield table.astype({"page": "Int32", "row_no": "Int32"})


def extract_report_rows(files: DataFrame) -> DataFrame:
    """Table rows (path, page, row_no, cells) of each file's page range; a file that cannot be read has one row with its ``error``.

    ``files`` has path, start_page, stop_page and content; repeated files count once.
    """
    once = files.select("path", "start_page", "stop_page", "content").dropDuplicates(["path"])
    return once.mapInPandas(_read, ROWS_SCHEMA)
