"""Spreadsheet exports of invoice lines, read on the executors.

An ``.xlsx`` file is a zip of XML parts: ``xl/workbook.xml`` lists the sheets in
order, ``xl/_rels/workbook.xml.rels`` maps each to its part, and
``xl/sharedStrings.xml`` holds the text that cells refer to by number. Python
unzips a file and cuts its first sheet and its strings into pieces of whole
elements; from there on they are rows. Spark's XML functions parse the pieces,
shared text is joined by file and number, and the header row names the columns.

Only the first sheet is read. A file that does not open as a spreadsheet, or
holds broken XML, yields no lines and one quarantine row with the reason.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import scratch_table

# Tasks run this module's functions, so ship them with the task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters of XML in a piece; a longer element is a piece of its own.
PIECE_CHARACTERS = 1_000_000

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Country"]
NUMBER_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]
LINE_COLUMNS = ["source_path", "sheet_row", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

ROW_SCHEMA = ("row array<struct<_r long, c array<struct<_r string, _t string, v string, `is` struct<t string, r array<struct<t string>>>>>>>, "
              "_corrupt_record string")
STRING_SCHEMA = "si array<struct<t string, r array<struct<t string>>>>, _corrupt_record string"
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}


def first_sheet_part(book: zipfile.ZipFile) -> str:
    """The name of the part that holds the first sheet."""
    relation = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    sheet = next(e for e in ET.fromstring(book.read("xl/workbook.xml")).iter() if e.tag.endswith("}sheet"))
    targets = {e.get("Id"): e.get("Target") for e in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    target = targets[sheet.get(relation)]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def cut_elements(part: io.BufferedIOBase, element: str, most: int = PIECE_CHARACTERS) -> Iterator[tuple[int, str]]:
    """An XML part as documents of up to ``most`` characters, each with whole ``element``s, and the number of those before it."""
    start = part.read(2)
    text = io.TextIOWrapper(io.BufferedReader(part), "utf-16" if start in (b"\xff\xfe", b"\xfe\xff") else "utf-8")
    part.seek(0)
    opening, closing = re.compile(rf"<(?:\w+:)?{element}[\s/>]"), re.compile(rf"</(?:\w+:)?{element}\s*>")
    buffer, root, before = "", None, 0
    while True:
        more = text.read(most)
        buffer += more
        if root is None and (found := re.search(r"<([^\s/>?!][^\s/>]*)[^>]*>", buffer)):
            root = found
            buffer = buffer[found.end():]
        first, ends = opening.search(buffer), [m.end() for m in closing.finditer(buffer)]
        if root and first and ends:
            piece, buffer = buffer[first.start():ends[-1]], buffer[ends[-1]:]
            yield before, f"{root.group()}{piece}</{root.group(1)}>"
            before += len(opening.findall(piece))
        if not more:
            break
    if root is None or not (root.group().endswith("/>") or buffer.rstrip().endswith(f"</{root.group(1)}>")):
        raise ValueError(f"{element} elements break off")


def unzipped(files: DataFrame) -> DataFrame:
    """The pieces of every file's first sheet (``kind`` "row") and shared strings ("si"), or its ``error``.

    ``before`` counts the elements of the file before the piece. Files are dealt
    out anew first: many can lie in one row group, which a single task would read.
    """
    names = ["path", "kind", "before", "xml", "error"]

    def pieces(content: bytes) -> Iterator[tuple]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                parts = {"row": first_sheet_part(book), "si": "xl/sharedStrings.xml"}
                for kind, name in parts.items():
                    if kind == "row" or name in book.namelist():
                        with book.open(name) as part:
                            yield from ((kind, before, xml, None) for before, xml in cut_elements(part, kind))
        except Exception as error:  # whatever keeps a file from opening, it is set aside with the reason
            yield None, None, None, f"{type(error).__name__}: {error}"

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for piece in pieces(content.as_py() or b""):
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([path.as_py(), *piece], types)], names)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(tasks, "path").mapInArrow(
        opened, "path string, kind string, before long, xml string, error string")


def _written_text(node: Column) -> Column:
    """The text of a string element: plain, or the parts of formatted text in a row. Reading aids are left out."""
    return F.coalesce(node["t"], F.array_join(F.transform(node["r"], lambda part: F.coalesce(part["t"], F.lit(""))), ""))


def _column_number(reference: Column) -> Column:
    """The number of a cell's column, from the letters of a reference such as ``AB12``."""
    letters = F.split(F.regexp_extract(reference, "^[A-Z]+", 0), "")
    return F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0), lambda n, c: n * 26 + F.ascii(c) - 64)


def sheet_cells(pieces: DataFrame) -> DataFrame:
    """``path``, ``sheet_row``, ``column``, ``type`` and ``value`` (as text) of every cell that has a value."""
    texts = pieces.where("kind = 'si'").select("path", "before", F.from_xml("xml", STRING_SCHEMA, XML_OPTIONS)["si"].alias("si")) \
        .select("path", "before", F.posexplode("si")).select("path", (F.col("before") + F.col("pos")).alias("number"), _written_text(F.col("col")).alias("shared"))
    rows = pieces.where("kind = 'row'").select("path", "before", F.from_xml("xml", ROW_SCHEMA, XML_OPTIONS)["row"].alias("rows")) \
        .select("path", "before", F.posexplode("rows").alias("place", "row"))
    cells = rows.select("path", F.coalesce("row._r", F.col("before") + F.col("place") + 1).alias("sheet_row"), F.posexplode("row.c").alias("place", "cell"))
    kind = F.coalesce("cell._t", F.lit("n"))
    cells = cells.select("path", "sheet_row", F.coalesce(_column_number(F.col("cell._r")), F.col("place") + 1).alias("column"), kind.alias("type"),
                         F.when(kind == "inlineStr", _written_text(F.col("cell.is"))).otherwise(F.col("cell.v")).alias("value"),
                         F.when(kind == "s", F.col("cell.v").try_cast("long")).alias("number"))
    return cells.join(texts, ["path", "number"], "left").select(
        "path", "sheet_row", "column", "type", F.when(F.col("type") == "s", F.col("shared")).otherwise(F.col("value")).alias("value")).where("value IS NOT NULL")


def _as_text(cell: Column) -> Column:
    """A number becomes its digits, without a decimal part if that is zero; text stays exactly as it is."""
    digits = F.regexp_replace(cell["value"].try_cast("double").try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    whole = cell["value"].try_cast("double").try_cast("decimal(38,0)").cast("string")
    number = F.when(cell["value"].try_cast("double") == F.floor(cell["value"].try_cast("double")), whole).otherwise(digits)
    return F.when(cell["type"] == "n", F.coalesce(number, cell["value"])).otherwise(cell["value"])


def _as_number(cell: Column) -> Column:
    return F.trim(cell["value"]).try_cast("double")


def _as_time(cell: Column) -> Column:
    """Days since 1899-12-30, to the nearest second; cells of the date type hold the time as text."""
    seconds = F.rint(_as_number(cell) * 86400).cast("decimal(18,6)")
    serial = F.lit("1899-12-30").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when(cell["type"] == "d", cell["value"].try_cast("timestamp_ntz")).otherwise(serial)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """The lines of every file of ``files`` (``path``, ``content``), one per non-empty row after the first.

    ``decode_error`` is NULL for lines. An unreadable file has one row with its
    path and the error, and no lines.
    """
    pieces = scratch_table(unzipped(files))
    broken = F.coalesce(F.from_xml("xml", ROW_SCHEMA, XML_OPTIONS)["_corrupt_record"], F.lit("")) != ""
    broken_text = F.coalesce(F.from_xml("xml", STRING_SCHEMA, XML_OPTIONS)["_corrupt_record"], F.lit("")) != ""
    faults = F.coalesce("error", F.when(F.when(F.col("kind") == "row", broken).otherwise(broken_text), F.lit("malformed XML")))
    errors = scratch_table(pieces.select("path", faults.alias("decode_error")).where("decode_error IS NOT NULL").groupBy("path").agg(F.min("decode_error").alias("decode_error")))

    cells = scratch_table(sheet_cells(pieces.join(errors, "path", "left_anti")))
    top = cells.groupBy("path").agg(F.min("sheet_row").alias("header_row"))
    cells = cells.join(top, "path")
    header = cells.where("sheet_row = header_row").select("path", "column", F.col("value").alias("name"))
    named = cells.where("sheet_row > header_row").join(header, ["path", "column"], "left")
    cell = F.struct("type", "value")
    rows = named.groupBy("path", "sheet_row").agg(*[
        F.max_by(F.when(F.col("name") == c, cell), F.when(F.col("name") == c, F.col("column"))).alias(c) for c in LINE_COLUMNS[2:]])
    values = {c: _as_text(F.col(c)) for c in TEXT_COLUMNS} | {c: _as_number(F.col(c)) for c in NUMBER_COLUMNS} | {"InvoiceDate": _as_time(F.col("InvoiceDate"))}
    lines = rows.withColumns(values).withColumns({"source_path": F.col("path"), "Quantity": F.col("Quantity").try_cast("long")}).select(*LINE_COLUMNS)
    return lines.withColumn("decode_error", F.lit(None).cast("string")) \
        .unionByName(errors.withColumnRenamed("path", "source_path"), allowMissingColumns=True)


def sheet_lines(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_error").isNull()).select(*LINE_COLUMNS)


def unreadable_files(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_error").isNotNull()).select("source_path", "decode_error")
