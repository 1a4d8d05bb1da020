"""Spreadsheet exports: a round trip through hand-built .xlsx files, and a truncated file."""

import datetime as dt
import io
import xml.etree.ElementTree as ET
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from patronage.operators import cleaning
from patronage.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(rows: list[list], notes_sheet: bool = False) -> bytes:
    """A minimal workbook: shared strings for text, numbers as numbers, None as an absent cell."""
    strings: list[str] = []

    def sst(text):
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{col_letter(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="s"><v>{sst(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    shared = f'<sst {NS}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>"
    sheets = '<sheet name="lines" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/>')
    if notes_sheet:
        sheets += '<sheet name="notes" sheetId="2" r:id="rId2"/>'
        rels += ('<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                 'relationships/worksheet" Target="worksheets/sheet2.xml"/>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {REL_NS}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if notes_sheet:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                                   "<is><t>InvoiceNo</t></is></c></row></sheetData></worksheet>")
    return buf.getvalue()


def serial(d: dt.datetime) -> float:
    return (d - dt.datetime(1899, 12, 30)).total_seconds() / 86400.0


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
# made-up invoice lines; invoice numbers stored as numbers and as text
FILE_A = [HEADER,
          [100, "85123A", "White Lantern ", 2, serial(dt.datetime(2021, 1, 2)), 10.0, 1.0, "United Kingdom"],
          ["C102", 22423, "Étagère", -1, serial(dt.datetime(2021, 6, 1, 9, 30)), 10.0, 1.0, "France"],
          [],
          [501, "X1", None, 0, serial(dt.datetime(2021, 5, 1, 10)), 7.0, 1.0, "France"],
          [500, "X2", "guest", 1, serial(dt.datetime(2021, 5, 1, 10)), 7.0, None, "Spain"]]
FILE_B = [HEADER, ["103", "X3", "lamp", 5, serial(dt.datetime(2021, 6, 30, 23, 59)), 10.0, 1.0, "uk"]]


@pytest.fixture(scope="module")
def decoded(spark):
    files = [("landing/a.xlsx", make_xlsx(FILE_A, notes_sheet=True)),
             ("landing/b.xlsx", make_xlsx(FILE_B)),
             ("landing/b-again.xlsx", make_xlsx(FILE_B)),
             ("landing/broken.xlsx", make_xlsx(FILE_B)[:200])]  # cut short on purpose: a made-up truncated file
    df = spark.createDataFrame(files, "path string, content binary")
    return workbooks.decode_workbooks(df).persist()


def test_files_of_one_partition_are_opened_by_several_tasks(spark):
    files = spark.createDataFrame([(f"landing/{i}.xlsx", make_xlsx(FILE_B)) for i in range(20)], "path string, content binary")
    assert workbooks.unzipped(files.coalesce(1)).select(F.spark_partition_id()).distinct().count() > 3


def test_lines_round_trip(decoded):
    lines = {(r["source_path"], r["sheet_row"]): r for r in workbooks.sheet_lines(decoded).collect()}
    assert sorted(lines) == [("landing/a.xlsx", 2), ("landing/a.xlsx", 3), ("landing/a.xlsx", 5),
                             ("landing/a.xlsx", 6), ("landing/b-again.xlsx", 2), ("landing/b.xlsx", 2)]
    first = lines[("landing/a.xlsx", 2)]
    assert (first["InvoiceNo"], first["StockCode"], first["Description"]) == ("100", "85123A", "White Lantern ")
    assert first["InvoiceDate"] == dt.datetime(2021, 1, 2)
    assert (first["Quantity"], first["UnitPrice"], first["CustomerID"]) == (2, 10.0, 1.0)
    second = lines[("landing/a.xlsx", 3)]
    assert (second["InvoiceNo"], second["StockCode"], second["Description"]) == ("C102", "22423", "Étagère")
    assert second["InvoiceDate"] == dt.datetime(2021, 6, 1, 9, 30)
    assert lines[("landing/a.xlsx", 5)]["Description"] is None
    assert lines[("landing/a.xlsx", 6)]["CustomerID"] is None
    assert lines[("landing/b.xlsx", 2)]["InvoiceDate"] == dt.datetime(2021, 6, 30, 23, 59)


def test_unreadable_file_is_quarantined(decoded):
    bad = workbooks.unreadable_files(decoded).collect()
    assert [r["source_path"] for r in bad] == ["landing/broken.xlsx"]
    assert workbooks.sheet_lines(decoded).where("source_path = 'landing/broken.xlsx'").count() == 0


def test_cleaning_like_the_feed(decoded):
    from pyspark.sql import functions as F
    lines = workbooks.sheet_lines(decoded).where(F.col("CustomerID").isNotNull()) \
        .withColumn("CustomerID", F.col("CustomerID").cast("long"))
    fact = cleaning.flag_cancellations(cleaning.split_revenue(cleaning.filter_valid_lines(lines)))
    rows = sorted((r["source_path"], r["sheet_row"], r["net_revenue"], r["is_cancelled"]) for r in fact.collect())
    assert rows == [("landing/a.xlsx", 2, 20.0, False), ("landing/a.xlsx", 3, -10.0, True),
                    ("landing/b-again.xlsx", 2, 50.0, False), ("landing/b.xlsx", 2, 50.0, False)]


def with_part(book: bytes, name: str, xml: str) -> bytes:
    """The workbook with one of its parts replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            new.writestr(part, xml if part == name else old.read(part))
    return out.getvalue()


def sheet(rows: str) -> str:
    return f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Description</t></is></c>' \
           f'<c r="B1" t="inlineStr"><is><t>InvoiceDate</t></is></c></row>{rows}</sheetData></worksheet>'


def read(spark, sheets: dict[str, str], strings: str | None = None):
    book = make_xlsx(FILE_B)
    if strings is not None:
        book = with_part(book, "xl/sharedStrings.xml", f"<sst {NS}>{strings}</sst>")
    files = [(path, with_part(book, "xl/worksheets/sheet1.xml", xml)) for path, xml in sheets.items()]
    return workbooks.decode_workbooks(spark.createDataFrame(files, "path string, content binary"))


def test_text_is_kept_exactly(spark):
    strings = ('<si><t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si><si><r><t>two</t></r><r><t xml:space="preserve"> parts </t></r></si>'
               '<si><t xml:space="preserve"> a &amp; b </t></si><si><t>12</t></si>')
    rows = "".join(f'<row r="{i + 2}"><c r="A{i + 2}" t="s"><v>{i}</v></c></row>' for i in range(4))
    lines = read(spark, {"a": sheet(rows)}, strings).orderBy("sheet_row").collect()
    assert [r.Description for r in lines] == ["東京", "two parts ", " a & b ", "12"]


def test_values_under_unknown_headers_and_dates_as_text(spark):
    rows = ('<row r="2"><c r="C2"><v>1</v></c></row><row r="3"/><row r="5"><c r="A5"><v>2.50</v></c><c r="B5" t="d"><v>2021-06-01T09:30:00</v></c></row>'
            '<row r="6"><c r="A6"><v>12345678.25</v></c><c r="B6"><v>44197.5</v></c></row>')
    lines = read(spark, {"a": sheet(rows)}).orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.Description, r.InvoiceDate, r.decode_error) for r in lines] == [
        (2, None, None, None), (5, "2.5", dt.datetime(2021, 6, 1, 9, 30), None), (6, "12345678.25", dt.datetime(2021, 1, 1, 12), None)]


def test_prefixes_empty_sheets_and_broken_xml(spark):
    good = sheet('<row r="2"><c r="A2"><v>7</v></c></row>')
    prefixed = good.replace("<", "<x:").replace("<x:/", "</x:").replace("xmlns=", "xmlns:x=")
    found = read(spark, {"prefixed": prefixed, "empty": f"<worksheet {NS}><sheetData/></worksheet>", "cut off": good[:-30],
                         "broken": good.replace("</c></row></sheetData>", "</row></sheetData>")})
    assert [(r.source_path, r.Description) for r in workbooks.sheet_lines(found).collect()] == [("prefixed", "7")]
    assert {r.source_path for r in workbooks.unreadable_files(found).collect()} == {"cut off", "broken"}


def test_long_parts_are_cut_between_elements():
    xml = f"<sst {NS}>" + "".join(f"<si><t>{i}</t></si>" for i in range(500)) + "<si/><si><t>é</t></si></sst>"
    pieces = list(workbooks.cut_elements(io.BytesIO(xml.encode()), "si", most=100))
    assert len(pieces) > 20 and pieces[-1][0] < 502
    for before, piece in pieces:
        strings = ET.fromstring(piece)
        assert strings[0][0].text in (str(before), None) if len(strings[0]) else True
