"""A slow, obviously-correct Python model of the ingest rules, for tests.

It walks every line character by character and applies the rules one row at
a time, independently of the Spark expressions it checks.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

COLUMNS = ["id", "category", "description", "quantity", "amount_excl_tax", "amount_inc_tax"]
MISSING = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA"}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE_IN_NAME = re.compile(r"[^_]*_([0-9]{1,2})_([0-9]{1,2})_([0-9]{4})")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split_csv(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j < n and line[j] == ",":
                i = j + 1
                continue
            break
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            break
        fields.append(line[i:k])
        i = k + 1
    return fields


def business_date(name):
    m = DATE_IN_NAME.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def manifest(uploads):
    out = []
    for u in uploads:
        d = business_date(u["file_name"])
        csv = u["file_name"].endswith(".csv")
        out.append({**u, "business_date": d, "is_csv": csv, "loadable": csv and d is not None})
    return out


def missing(v):
    return v is None or v == "" or v in MISSING


def number(v):
    t = v.strip(" \t\n\r\x0b\x0c")
    if not NUMBER.fullmatch(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def quantity(v):
    if missing(v):
        return None
    d = number(v)
    if d is None:
        return None
    q = int(d)
    return q if -(2**63) <= q < 2**63 else None


def amount(v):
    """(ok, value)"""
    if missing(v):
        return True, None
    d = number(v)
    if d is None:
        return False, None
    if abs(d) >= Decimal(10) ** 17:
        return False, None
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(r) >= Decimal(10) ** 16:
        return False, None
    return True, r


def by_upload(lines):
    grouped = {}
    for ln in lines:
        grouped.setdefault(ln["upload_id"], {})[ln["line_no"]] = ln["line_text"]
    return grouped


def header(texts):
    if not texts or 1 not in texts:
        return False, 0, None
    h = texts[1]
    if h.startswith("﻿"):
        h = h[1:]
    if h.endswith("\r"):
        h = h[:-1]
    fields = split_csv(h)
    return sorted(fields) == sorted(COLUMNS), len(fields), fields


def scan(uploads, lines):
    """(header rows, scanned rows) over loadable uploads."""
    texts = by_upload(lines)
    headers, rows = {}, []
    for u in manifest(uploads):
        if not u["loadable"]:
            continue
        ok, count, names = header(texts.get(u["upload_id"]))
        headers[u["upload_id"]] = {**u, "header_ok": ok, "column_count": count}
        if not ok:
            continue
        for no, text in sorted(texts[u["upload_id"]].items()):
            if no <= 1:
                continue
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                continue
            fields = split_csv(text)
            row = {"upload_id": u["upload_id"], "line_no": no, "field_count": len(fields)}
            for pos, name in enumerate(names):
                row[name] = fields[pos] if pos < len(fields) else None
            rows.append(row)
    return headers, rows


def classify(row):
    if row["field_count"] > 6:
        return "too_many_fields"
    if row["id"] is None or row["id"] == "":
        return "missing_id"
    if quantity(row["quantity"]) is None:
        return "bad_quantity"
    if not amount(row["amount_excl_tax"])[0]:
        return "bad_amount_excl_tax"
    if not amount(row["amount_inc_tax"])[0]:
        return "bad_amount_inc_tax"
    return None


def text_or_none(v):
    return None if v in (None, "") else v


def coerce(row):
    return {
        "upload_id": row["upload_id"],
        "line_no": row["line_no"],
        "id": row["id"],
        "category": text_or_none(row["category"]),
        "description": text_or_none(row["description"]),
        "quantity": quantity(row["quantity"]),
        "amount_excl_tax": amount(row["amount_excl_tax"])[1],
        "amount_inc_tax": amount(row["amount_inc_tax"])[1],
    }


def stages(folder):
    uploads = read(folder, "upload_files")
    lines = read(folder, "landing_lines")
    headers, rows = scan(uploads, lines)
    rejects = [{**r, "reason": classify(r)} for r in rows if classify(r)]
    clean = [coerce(r) for r in rows if not classify(r)]
    counts = {}
    for c in clean:
        counts[(c["upload_id"], c["id"])] = counts.get((c["upload_id"], c["id"]), 0) + 1
    duplicated = [{**c, "copies": counts[(c["upload_id"], c["id"])]} for c in clean if counts[(c["upload_id"], c["id"])] > 1]
    batch = []
    for c in clean:
        if counts[(c["upload_id"], c["id"])] == 1:
            h = headers[c["upload_id"]]
            batch.append(
                {
                    "upload_id": c["upload_id"],
                    "uploaded_at": h["uploaded_at"],
                    "id": c["id"],
                    "category": c["category"],
                    "name": c["description"],
                    "quantity": c["quantity"],
                    "amount_excl_tax": c["amount_excl_tax"],
                    "amount_inc_tax": c["amount_inc_tax"],
                    "transaction_date": h["business_date"],
                }
            )
    return {"headers": headers, "rows": rows, "rejects": rejects, "clean": clean, "duplicated": duplicated, "batch": batch}


LEDGER = ["id", "category", "name", "quantity", "amount_excl_tax", "amount_inc_tax", "transaction_date"]


def first_per_id(batch, seen):
    out = {}
    for b in sorted(batch, key=lambda r: (r["uploaded_at"], r["upload_id"])):
        if b["id"] in seen or b["id"] in out:
            continue
        out[b["id"]] = b
    return list(out.values())


def etl_run(folder):
    history = read(folder, "ledger_history")
    seen = {h["id"] for h in history}
    return first_per_id(stages(folder)["batch"], seen)
