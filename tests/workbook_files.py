"""Writing small XLSX files for tests (no spreadsheet library is needed).

Cells are given as ``{ref: value}``; a value is a number, a string (written as
an inline string unless ``shared`` is set), or a ``(type, xml)`` pair written
verbatim inside ``<c>`` (formulas, booleans, errors, rich text).
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell_xml(ref: str, value, shared: list[str] | None) -> str:
    if isinstance(value, tuple):
        kind, inner = value
        t = f' t="{kind}"' if kind else ""
        return f'<c r="{ref}"{t}>{inner}</c>'
    if isinstance(value, int | float):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if shared is not None:
        if value not in shared:
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def sheet_xml(rows: dict[int, dict[str, object]], shared: list[str] | None = None) -> str:
    body = []
    for r in sorted(rows):
        cells = "".join(_cell_xml(ref, v, shared) for ref, v in rows[r].items())
        body.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def workbook_bytes(sheets: list[tuple[str, str]], shared: list[str] | None = None,
                   part_names: list[str] | None = None) -> bytes:
    """A workbook whose sheets, in workbook order, are ``(name, sheet xml)``."""
    part_names = part_names or [f"sheet{i + 1}.xml" for i in range(len(sheets))]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="x"/>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/{p}"/>'
            for i, p in enumerate(part_names)
        )
        if shared is not None:
            rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for (_, xml), p in zip(sheets, part_names):
            z.writestr(f"xl/worksheets/{p}", xml)
    return buf.getvalue()


def simple_workbook(rows: list[tuple[str, list[object]]]) -> bytes:
    """One sheet: each row is a label and its month cells, starting at row 1."""
    out = {}
    for i, (label, cells) in enumerate(rows, start=1):
        row = {f"A{i}": label} if label is not None else {}
        for j, v in enumerate(cells):
            if v is not None:
                row[f"{chr(ord('B') + j)}{i}"] = v
        out[i] = row
    return workbook_bytes([("Indicadores", sheet_xml(out))])
