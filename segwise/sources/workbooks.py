"""Rows of a spreadsheet workbook (.xlsx) as text, with the standard library alone.

The first sheet in the workbook's own order is read.  A cell that is formatted as a date holds
a day number; it becomes date text that the cleaning rules accept.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Numbers of the built-in cell formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: What a format code may hold besides date letters: quoted text, escaped characters, colours and locales.
NO_DATE_LETTERS = re.compile(r'"[^"]*"|\\.|_.|\[[^\]]*\]')


def sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet; empty cells are None, numbers are written without exponent."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        path, first_day = _first_sheet(book)
        shared = [_text(item) for item in _part(book, "xl/sharedStrings.xml").iter(MAIN + "si")]
        dates = _date_styles(_part(book, "xl/styles.xml"))
        with book.open(path) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != MAIN + "row":
                    continue
                cells: list[str | None] = []
                for cell in row.iter(MAIN + "c"):
                    # A cell without a reference follows the one before it.
                    at = _column(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (at + 1 - len(cells))
                    cells[at] = _value(cell, shared, dates, first_day)
                yield cells
                row.clear()


def _part(book: zipfile.ZipFile, name: str) -> ElementTree.Element:
    """A part of the workbook, or an empty element where it has none of that name."""
    return ElementTree.fromstring(book.read(name)) if name in book.namelist() else ElementTree.Element("none")


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, dt.datetime]:
    """Where the first sheet lies in the archive, and the date that day number 0 stands for."""
    main = _part(book, "xl/workbook.xml")
    links = {link.get("Id"): link.get("Target") for link in _part(book, "xl/_rels/workbook.xml.rels")}
    target = links[[sheet.get(LINK) for sheet in main.iter(MAIN + "sheet")][0]]
    since_1904 = any(p.get("date1904") in ("1", "true") for p in main.iter(MAIN + "workbookPr"))
    return posixpath.join("xl", target).lstrip("/"), dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Positions of the cell styles that show dates."""
    codes = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(MAIN + "numFmt")}
    shown = {number for number, code in codes.items() if re.search("[ymdhs]", NO_DATE_LETTERS.sub("", code), re.IGNORECASE)}
    formats = [int(style.get("numFmtId", 0)) for group in styles.iter(MAIN + "cellXfs") for style in group]
    return {i for i, number in enumerate(formats) if number in shown or (number in DATE_FORMATS and number not in codes)}


def _text(item: ElementTree.Element) -> str:
    """The text of a string item, without the reading aids that some languages add."""
    return "".join(t.text or "" for path in (f"{MAIN}t", f"{MAIN}r/{MAIN}t") for t in item.findall(path))


def _column(reference: str) -> int:
    """Column number, from 0, of a reference such as 'AB12'."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _value(cell: ElementTree.Element, shared: list[str], dates: set[int], first_day: dt.datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(_text(item) for item in cell.findall(MAIN + "is"))
    value = cell.findtext(MAIN + "v")
    if not value or kind not in ("s", "n"):
        return value
    if kind == "s":
        return shared[int(value)]
    if int(cell.get("s", 0)) in dates:
        moment = first_day + dt.timedelta(seconds=round(float(value) * 86400))
        return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()
    # Binary fractions are stored with 17 digits; 15 are what was typed.
    return format(Decimal(format(float(value), ".15g")), "f")
