"""Helpers for building small Excel workbooks in tests."""

import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Indices of the two cell styles that use custom number formats.
CUSTOM_DATE, CUSTOM_AMOUNT = 3, 4
_CUSTOM_NUMBER_FORMATS = {164: "[$-409]dd/mm/yyyy;@", 165: r'[Red]"Rs." #,##0.00\s;dd'}


class RawCellXml(str):
    """A cell's XML attributes and content, written verbatim."""


def build_workbook(
    sheets: dict[str, list[list] | str],
    shared_strings_xml: str = "",
    settings_xml: str = "",
) -> bytes:
    """Build an XLSX workbook from sheets given as rows of values or as raw row XML.

    `shared_strings_xml` is prepended to the shared strings generated from cell values. Worksheet
    parts are numbered in reverse, so a reader must resolve the relationships to order the sheets.
    """
    strings: list[str] = []

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, RawCellXml):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)) / timedelta(1)
            return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
        if isinstance(value, str):
            strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
            return f'<c r="{address}" t="s"><v>{shared_strings_xml.count("<si>") + len(strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_sheet_xml(rows: list[list] | str) -> str:
        if not isinstance(rows, str):
            rows = "".join(
                f'<row r="{r}">'
                + "".join(
                    build_cell_xml(f"{_get_column_letters(c)}{r}", value)
                    for c, value in enumerate(values, 1)
                )
                + "</row>"
                for r, values in enumerate(rows, 1)
            )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    part_numbers = range(len(sheets), 0, -1)
    parts = {
        f"xl/worksheets/s{n}.xml": build_sheet_xml(rows)
        for n, rows in zip(part_numbers, sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="r{n}"/>' for n, s in enumerate(sheets)
    )
    custom_formats = _CUSTOM_NUMBER_FORMATS.items()
    number_formats = (
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in custom_formats
    )
    cell_formats_xml = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 22, 4, *_CUSTOM_NUMBER_FORMATS)
    )
    styles_xml = f"<numFmts>{''.join(number_formats)}</numFmts><cellXfs>{cell_formats_xml}</cellXfs>"
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [("worksheet", f"worksheets/s{n}.xml") for n in part_numbers]
            + [("styles", "/xl/styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings_xml}<sheets>{sheets_xml}</sheets>'
            "</workbook>"
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}{"".join(strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def create_drop_folder(parent: Path, files: dict[str, bytes]) -> str:
    """Write the files to a drop folder under `parent` and return its path."""
    for name, content in files.items():
        path = parent / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(parent / "drop")


def _get_column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_get_column_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'
