"""The page contents of PDF files, found as a reader finds them: from the end of the file.

The last lines name the cross-reference table, the table says where every object starts, and the
trailer leads through the page tree to each page's content stream. Only this step runs in Python,
once per file on the executors; :mod:`docflow.functions.pdf` reads the contents with column
expressions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

PAGES_SCHEMA = "path string, modification_time timestamp, length bigint, pages array<string>, decode_error string"


class UnreadablePdf(ValueError):
    """Why the pages of a file cannot be read."""


def _value(part: bytes, key: bytes, pattern: bytes) -> bytes | None:
    """What follows ``/key`` in a dictionary, if it looks like ``pattern``."""
    found = re.search(rb"/" + key + rb"\b\s*(" + pattern + rb")", part, re.DOTALL)
    return found and found[1]


def _references(part: bytes | None) -> list[int]:
    return [int(n) for n in re.findall(rb"(\d+)\s+\d+\s+R\b", part or b"")]


class _File:
    """Objects of one file by their number."""

    def __init__(self, data: bytes):
        if not data:
            raise UnreadablePdf("the file is empty")
        if b"%PDF-" not in data[:1024]:
            raise UnreadablePdf("the file is not a PDF")
        start = re.findall(rb"startxref\s+(\d+)", data[-2048:])
        if not start:
            raise UnreadablePdf("the file is cut short: it has no cross-reference table")
        self.data, self.places, self.trailer = data, {}, b""
        seen, at = set(), int(start[-1])
        while at is not None and at not in seen:  # a changed file has one table per version, the newest first
            seen.add(at)
            at = self._read_table(at)

    def _read_table(self, at: int) -> int | None:
        table = re.compile(rb"\s*xref\s+(.*?)trailer\s*(<<.*?>>)\s*startxref", re.DOTALL).match(self.data, at)
        if not table:
            raise UnreadablePdf("the cross-reference table is damaged")
        numbers = table[1].split()
        while len(numbers) >= 2:
            first, count = int(numbers[0]), int(numbers[1])
            entries, numbers = numbers[2:2 + 3 * count], numbers[2 + 3 * count:]
            for i, (place, kind) in enumerate(zip(entries[::3], entries[2::3])):
                self.places.setdefault(first + i, int(place) if kind == b"n" else None)
        self.trailer = self.trailer or table[2]
        before = _value(table[2], b"Prev", rb"\d+")
        return before and int(before)

    def start(self, number: int) -> int:
        """Where the content of an object starts."""
        place = self.places.get(number)
        head = place is not None and re.compile(rb"\s*%d\s+\d+\s+obj\b" % number).match(self.data, place)
        if not head:
            raise UnreadablePdf(f"object {number} is missing")
        return head.end()

    def plain(self, number: int) -> bytes:
        """An object without a stream, or the dictionary of one that has a stream."""
        start = self.start(number)
        end = re.compile(rb"\bendobj\b|\bstream\r?\n").search(self.data, start)
        return self.data[start:end.start() if end else None]

    def stream(self, number: int) -> bytes:
        head = self.plain(number)
        length = _value(head, b"Length", rb"\d+(?:\s+\d+\s+R\b)?")
        if length is None:
            raise UnreadablePdf(f"stream {number} has no length")
        size = int(self.plain(_references(length)[0]) if _references(length) else length)
        start = re.compile(rb"\s*stream\r?\n").match(self.data, self.start(number) + len(head.rstrip()))
        body = self.data[start.end():start.end() + size] if start else b""
        if len(body) < size or not start:
            raise UnreadablePdf(f"stream {number} is cut short")
        filters = re.findall(rb"/(\w+)", _value(head, b"Filter", rb"\[[^\]]*\]|/\w+") or b"")
        for name in filters:
            if name != b"FlateDecode":
                raise UnreadablePdf(f"stream {number} has the filter {name.decode('latin-1')}")
            try:
                body = zlib.decompress(body)
            except zlib.error:
                raise UnreadablePdf(f"stream {number} is damaged") from None
        return body


def page_contents(data: bytes) -> list[bytes]:
    """The content of every page, in the order of the page tree."""
    file = _File(data)
    if b"/Encrypt" in file.trailer:
        raise UnreadablePdf("the file is encrypted")
    waiting = _references(_value(file.plain((_references(_value(file.trailer, b"Root", rb"\d+\s+\d+\s+R")) or [-1])[0]), b"Pages", rb"\d+\s+\d+\s+R"))
    pages, seen = [], set()
    while waiting:
        number = waiting.pop(0)
        if number in seen:
            raise UnreadablePdf("the page tree runs in a circle")
        seen.add(number)
        node = file.plain(number)
        kids = _value(node, b"Kids", rb"\[[^\]]*\]")
        if kids is not None:
            waiting[:0] = _references(kids)
        else:
            pages.append(b"\n".join(map(file.stream, _references(_value(node, b"Contents", rb"\[[^\]]*\]|\d+\s+\d+\s+R")))))
    return pages


def read_pages(files: DataFrame) -> DataFrame:
    """``path, modification_time, length, pages, decode_error`` of files with their bytes in ``content``.

    ``pages`` holds one character per byte. A file that cannot be read has the reason instead; it never
    stops the others. Store the result before using it twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, errors = [], []
            for content in batch.column("content"):
                try:
                    pages.append([page.decode("latin-1") for page in page_contents(content.as_py() or b"")])
                    errors.append(None)
                except (UnreadablePdf, ValueError, OverflowError) as reason:
                    pages.append(None)
                    errors.append(str(reason) if isinstance(reason, UnreadablePdf) else "the file is damaged")
            yield pa.record_batch([batch.column("path"), batch.column("modification_time"), batch.column("length"),
                                   pa.array(pages, pa.list_(pa.string())), pa.array(errors, pa.string())],
                                  names=["path", "modification_time", "length", "pages", "decode_error"])
    return files.select("path", "modification_time", "length", "content").mapInArrow(run, PAGES_SCHEMA)
