"""Reference XLSX parser that supports only the features used by the sample files."""

import html
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce

_CELL_PATTERN = re.compile(
    r'<c r="([A-Z]+)(\d+)"(?: s="(\d+)")?(?: t="(\w+)")?>(.*?)</c>', re.DOTALL
)


def is_readable(name: str, content: bytes) -> bool:
    return (
        name.endswith(".xlsx")
        and "/" not in name
        and zipfile.is_zipfile(io.BytesIO(content))
    )


def parse_sheets(
    content: bytes, custom_dates: bool = False
) -> Iterator[tuple[str, dict]]:
    """Yield each sheet's name and its non-empty cell values, keyed by (row, column)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t[^>]*>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    styles_xml = parts["xl/styles.xml"]
    workbook_xml = parts["xl/workbook.xml"]
    format_ids = [
        int(n)
        for n in re.findall(r'<xf numFmtId="(\d+)"', styles_xml.split("<cellXfs")[1])
    ]
    date_format_ids = set(range(14, 23)) | {
        int(format_id)
        for format_id, code in re.findall(
            r'<numFmt numFmtId="(\d+)" formatCode="(.*?)"', styles_xml
        )
        if custom_dates
        and re.match(r'(?i)(?>".*?"|\[.*?]|\\.|[^;])*?[dmyhs]', html.unescape(code))
    }
    uses_1904_dates = re.search('date1904="(1|true)"', workbook_xml)
    epoch = datetime(1904, 1, 1) if uses_1904_dates else datetime(1899, 12, 30)
    targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    for name, rel_id in re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', workbook_xml):
        cells = {}
        for column_letters, row, style, cell_type, body in _CELL_PATTERN.findall(
            parts[f"xl/{targets[rel_id]}"]
        ):
            raw_value = "".join(re.findall("<v>(.*)</v>", body))
            value = ""
            if cell_type in ("s", "inlineStr"):
                value = (
                    shared_strings[int(raw_value)]
                    if cell_type == "s"
                    else extract_text(body)
                )
            elif cell_type == "b":
                value = raw_value == "1"
            elif cell_type != "e" and format_ids[int(style or 0)] in date_format_ids:
                value = epoch + timedelta(0, round(float(raw_value) * 86400))
            elif cell_type != "e":
                value = float(raw_value)
            if value != "":
                cells[
                    int(row),
                    reduce(lambda acc, c: 26 * acc + int(c, 36) - 9, column_letters, 0),
                ] = value
        yield html.unescape(name), cells
