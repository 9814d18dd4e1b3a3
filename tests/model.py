"""A plain-Python, row-at-a-time model of the export cleaning rules.

Used by the tests as an independent check of the Spark transform: it reads
the same Parquet tables with pyarrow and applies each rule to one value at a
time with Python's ``re``, ``decimal`` and ``datetime``.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

NULL_TOKENS = {"", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A"}
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
      "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
TEXT = ["supplier_name", "entity_name", "executing_unit", "order_status", "purchase_type", "procedure",
        "framework_agreement", "catalog", "category", "product_description", "product_brand",
        "delivery_department", "delivery_province", "delivery_district"]
INTS = {"row_number": 63, "supplier_ruc": 63, "entity_ruc": 63, "delivery_number": 31, "delivery_quantity": 63}
CATS = {"COMPUTADORA DE ESCRITORIO", "COMPUTADORA PORTATIL", "COMPUTADORA TODO EN UNO",
        "ESTACION DE TRABAJO", "ESTACION DE TRABAJO PORTATIL"}
STOPS = ["PROCESADOR", "RAM", "ALMACENAMIENTO", "PANTALLA", "LAN", "WLAN", "BLUETOOTH", "USB", "VGA", "HDMI",
         "SIST. OPER", "BATERIA", "PESO", "UNIDAD OPTICA", "CAMARA WEB", "TECLADO", "MOUSE",
         "SUITE OFIMATICA PRE-INSTALADA", "SUITE OFIMATICA", "G. F", "SIST. MANEJO RAEE"]
_END = r"(?=\s+(?:" + "|".join(re.escape(s) for s in STOPS) + r")\s*:|\s+UNIDAD(?!\s+OPTICA)|\s*$)"
LABELS = {"spec_processor": "PROCESADOR", "spec_ram": "RAM", "spec_storage": "ALMACENAMIENTO"}
SPEC_RE = {k: re.compile(re.escape(v) + r"\s*:\s*(.+?)" + _END) for k, v in LABELS.items()}
MODEL_RE = re.compile(r"UNIDAD(?!\s+OPTICA)\s+(.+?)\s+SIST\. MANEJO RAEE")
CPU_RE = re.compile(r"^(?:[0-9]+\s*X\s*)?(INTEL|AMD)\s+(.+)$", re.IGNORECASE)
DAY_FIRST = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?")
NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def strip(s):
    return None if s is None else s.strip(WS)


def token(s):
    return None if s is None or s in NULL_TOKENS else s


def norm_text(s):
    if s is None:
        return None
    u = strip(s).upper()
    return None if u in ("", "NAN", "NONE") else u


def parse_date(s):
    if s is None:
        return None
    s = strip(s)
    for rx, order in ((DAY_FIRST, (3, 2, 1)), (ISO, (1, 2, 3))):
        m = rx.fullmatch(s)
        if m:
            y, mo, d = (int(m.group(i)) for i in order)
            h, mi, sec = (int(m.group(i) or 0) for i in (4, 5, 6))
            try:
                return dt.datetime(y, mo, d, h, mi, sec)
            except ValueError:
                return None
    return None


def canonical(s, style):
    if s is None or style is None:
        return None
    s = strip(s)
    if s.startswith("S/."):
        s = strip(s[3:])
    if style == "comma":
        s = s.replace(".", "").replace(",", ".")
    return s if NUMBER.fullmatch(s) else ""


def amount(s, style):
    c = canonical(s, style)
    if not c:
        return None
    try:
        v = Decimal(c).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def whole(s, style, bits):
    c = canonical(s, style)
    if not c:
        return None
    w, _, f = c.partition(".")
    if f.strip("0"):
        return None
    v = int(w)
    return v if -(2 ** bits) <= v < 2 ** bits else None


def tier(v):
    if v is None:
        return None
    if v < 0:
        return "mega"
    for hi, label in ((10_000, "micro"), (100_000, "small"), (500_000, "medium"), (1_000_000, "large")):
        if v < hi:
            return label
    return "mega"


def specs(desc):
    out = {"product_category": None, "spec_processor": None, "spec_ram": None, "spec_storage": None,
           "spec_model": None, "spec_processor_brand": None, "spec_processor_sku": None}
    if desc is None:
        return out
    if ":" in desc:
        cat = desc.split(":", 1)[0].rstrip(WS)
        out["product_category"] = cat or None
    for k, rx in SPEC_RE.items():
        m = rx.search(desc)
        if m:
            out[k] = strip(m.group(1)) or None
    m = MODEL_RE.search(desc)
    if m:
        out["spec_model"] = strip(m.group(1)) or None
    if out["spec_processor"]:
        m = CPU_RE.match(out["spec_processor"])
        if m:
            out["spec_processor_brand"] = m.group(1).upper()
            out["spec_processor_sku"] = strip(m.group(2).upper()) or None
    return out


def file_info(folder: str) -> dict[int, dict]:
    info = {}
    names = dict(HEADERS)
    for f in read(folder, "export_files"):
        name = f["file_name"]
        suffix = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        reader = {"csv": "csv", "xlsx": "workbook"}.get(suffix)
        snap = name.startswith("snapshot_")
        mapped = {names.get(strip(h)) for h in f["header"]}
        info[f["file_id"]] = {
            "name": name, "landed_at": f["landed_at"], "reader": reader,
            "style": None if reader is None else ("dot" if reader == "workbook" or snap else "comma"),
            "has_price": "unit_price_pen" in mapped, "has_category": "category" in mapped,
        }
    return info


HEADERS = [("Nro", "row_number"), ("Código Acuerdo Marco", "framework_code"), ("Ruc Proveedor", "supplier_ruc"),
           ("Razón Social Proveedor", "supplier_name"), ("Ruc Entidad", "entity_ruc"),
           ("Razón Social Entidad", "entity_name"), ("Unidad Ejecutora", "executing_unit"),
           ("Procedimiento", "procedure"), ("Tipo de Compra", "purchase_type"), ("Orden Electrónica", "order_id"),
           ("Estado de la Orden Electrónica", "order_status"), ("Fecha Publicación", "published_date"),
           ("Fecha Aceptación", "accepted_date"), ("Acuerdo Marco", "framework_agreement"),
           ("Ubigeo Proveedor", "supplier_ubigeo"), ("Catálogo", "catalog"), ("Categoría", "category"),
           ("Descripción Ficha Producto", "product_description"), ("Marca Ficha Producto", "product_brand"),
           ("Nro. Parte", "part_number"), ("Nro. Entrega", "delivery_number"),
           ("Dep. Entrega", "delivery_department"), ("Prov. Entrega", "delivery_province"),
           ("Dist. Entrega", "delivery_district"), ("Cantidad Entrega", "delivery_quantity"),
           ("Precio Unitario", "unit_price_pen"), ("Sub Total", "subtotal_pen")]
RAW = [c for _, c in HEADERS]


def clean_line(row: dict, f: dict, as_of: dt.date) -> dict:
    r = {c: token(row[c]) for c in RAW}
    out = dict(r)
    for c in ("published_date", "accepted_date"):
        out[c] = parse_date(r[c])
    for c in ("unit_price_pen", "subtotal_pen"):
        out[c] = amount(r[c], f["style"])
    for c, bits in INTS.items():
        out[c] = whole(r[c], f["style"], bits)
    for c in TEXT:
        out[c] = norm_text(r[c])
    p, sub = out["published_date"], out["subtotal_pen"]
    out.update({
        "order_year": p.year if p else None, "order_month": p.month if p else None,
        "order_quarter": (p.month - 1) // 3 + 1 if p else None, "order_ym": p.strftime("%Y-%m") if p else None,
        "value_tier": tier(sub), "is_cancelled": bool(out["order_status"] and "ANUL" in out["order_status"]),
        "flag_zero_value": sub is None or sub == 0, "flag_negative_value": sub is not None and sub < 0,
        "flag_future_date": p is not None and p > dt.datetime(as_of.year, as_of.month, as_of.day),
        "flag_missing_supplier": out["supplier_name"] is None and out["supplier_ruc"] is None,
        "flag_missing_entity": out["entity_name"] is None and out["entity_ruc"] is None,
        "_source_file": f["name"], "file_id": row["file_id"], "line_no": row["line_no"],
        "_order": (f["landed_at"], row["file_id"], row["line_no"]),
    })
    price_ok = not f["has_price"] or (out["unit_price_pen"] is not None and out["unit_price_pen"] != 0)
    cat_ok = not f["has_category"] or out["category"] in CATS
    out["_price_ok"], out["_cat_ok"] = price_ok, cat_ok
    return out


def transform(folder: str, as_of=dt.date(2025, 1, 1), file_ids=None) -> dict:
    """Rows of the transform as one batch, keyed by ``order_id`` (last kept line in file order)."""
    info = file_info(folder)
    best: dict = {}
    for row in read(folder, "export_rows"):
        f = info.get(row["file_id"])
        if f is None or f["reader"] is None or (file_ids is not None and row["file_id"] not in file_ids):
            continue
        line = clean_line(row, f, as_of)
        if not (line["_price_ok"] and line["_cat_ok"]):
            continue
        k = line["order_id"]
        if k not in best or best[k]["_order"] < line["_order"]:
            best[k] = line
    for line in best.values():
        line.update(specs(line["product_description"]))
    return best
