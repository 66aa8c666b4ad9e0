"""Plain-Python readings of the load rules, used as brute-force references in tests."""

from __future__ import annotations

import base64
import csv
import datetime as dt
import io
import json
import re
import unicodedata

TS = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?")
INT = re.compile(r"[+-]?\d+")
DBL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
MONEY = re.compile(r"[+-]?\d+(\.\d{1,2})?")
FARE_COLUMNS = [("TransactionDate", "timestamp"), ("SequenceNumber", "long"), ("ServiceProvider", "string"),
                ("Location", "string"), ("Type", "string"), ("Service", "string"), ("Discount", "double"),
                ("Amount", "double"), ("Balance", "double")]


def fare_cast(kind, text):
    if kind == "string":
        return text, False
    if text == "":
        return None, False
    try:
        if kind == "timestamp":
            return (dt.datetime.fromisoformat(text.rstrip("Z").replace("T", " ")), False) if TS.fullmatch(text) else (None, True)
        if kind == "long":
            ok = INT.fullmatch(text) and -2 ** 63 <= int(text) < 2 ** 63
            return (int(text), False) if ok else (None, True)
        return (float(text), False) if DBL.fullmatch(text) else (None, True)
    except ValueError:
        return None, True


def fare_typed(fields):
    values, reasons = [], []
    for i, (name, kind) in enumerate(FARE_COLUMNS):
        value, error = fare_cast(kind, fields[i] if i < len(fields) else "")
        values.append(value)
        if error:
            reasons.append(f"{name}:cast")
        elif name in ("TransactionDate", "SequenceNumber") and value is None:
            reasons.append(f"{name}:required")
    return values, reasons


def fare_strict(lines):
    """(accepted rows, {(file, line_no): reasons}) from (file, line_no, line) rows of one delivery."""
    accepted, rejects = [], {}
    for name, n, line in lines:
        if n == 1 or line.strip() == "":
            continue
        values, reasons = fare_typed(next(csv.reader([line])))
        if reasons:
            rejects[(name, n)] = reasons
        else:
            accepted.append(tuple(values))
    return accepted, rejects


def fare_relational(files):
    """Rows (with file name) of files that fit the relational table; ``files`` maps name -> lines."""
    limits = {"ServiceProvider": 50, "Location": 100, "Type": 50, "Service": 50}
    names = [c for c, _ in FARE_COLUMNS]
    out = []
    for name, lines in files.items():
        records = [r for r in csv.reader(io.StringIO("\n".join(lines) + "\n")) if r]
        rows, ok = [], True
        for rec in records[1:]:
            values, reasons = fare_typed(rec)
            if (len(rec) < 9 or reasons or not -2 ** 31 <= values[1] < 2 ** 31
                    or any(len(values[names.index(c)]) > n for c, n in limits.items())):
                ok = False
                break
            rows.append(tuple(values) + (name,))
        if ok:
            out.extend(rows)
    return out


def sales_record(line):
    """(reason, (date, product, amount text, quantity)) for one sales feed record."""
    f = next(csv.reader([line]), [""])
    if len(f) != 4:
        return "field_count", None
    try:
        day = dt.date.fromisoformat(f[0]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", f[0]) else None
    except ValueError:
        day = None
    if day is None:
        return "transaction_date", None
    pid = f[1].strip(" ")
    if not re.fullmatch(r"\d+", pid) or int(pid) >= 2 ** 63:
        return "product_id", None
    if f[2] != "" and not MONEY.fullmatch(f[2]):
        return "amount", None
    if f[3] != "" and not INT.fullmatch(f[3]):
        return "quantity", None
    return None, (day, int(pid), f[2] or None, int(f[3]) if f[3] else None)


LOG_KINDS = {"ip": "s", "user_id": "s", "lat": "n", "lng": "n", "timestamp": "s", "http_request": "s",
             "http_response": "i", "num_bytes": "i", "user_agent": "s"}


def _no_constants(_):
    raise ValueError


def web_log_reason(line):
    try:
        obj = json.loads(line, parse_constant=_no_constants)
    except Exception:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if set(obj) - set(LOG_KINDS):
        return "unknown_key"
    if obj.get("ip") is None:
        return "missing_ip"
    for key, value in obj.items():
        if value is None:
            continue
        kind = LOG_KINDS[key]
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        ok = (isinstance(value, str) if kind == "s" else number if kind == "n"
              else number and isinstance(value, int))
        if not ok:
            return "wrong_type"
    return None


def lab_reason(body):
    try:
        env = json.loads(body, parse_constant=_no_constants)
    except Exception:
        return "bad_envelope"
    if not isinstance(env, dict) or not isinstance(env.get("message"), dict) \
            or not isinstance(env["message"].get("data"), str):
        return "bad_envelope"
    data = env["message"]["data"]
    try:
        if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
            raise ValueError
        raw = base64.b64decode(data + "=" * (-len(data) % 4), validate=True)
    except Exception:
        return "bad_base64"
    try:
        payload = json.loads(raw.decode("utf-8"), parse_constant=_no_constants)
        if not isinstance(payload, dict):
            raise ValueError
    except Exception:
        return "bad_payload"
    ident, status = payload.get("id"), payload.get("status")
    if not (isinstance(ident, int) and not isinstance(ident, bool)) or not (status is None or isinstance(status, str)):
        return "wrong_type"
    return None


def upload_extension(filename):
    part = filename.rsplit("/", 1)[-1]
    dot = part.rfind(".")
    return part[dot + 1:] if dot > 0 else ""


def secure_name(filename):
    text = unicodedata.normalize("NFKD", filename).encode("ascii", "ignore").decode("ascii")
    text = text.replace("/", " ").replace("\\", " ")
    return re.sub(r"[^A-Za-z0-9_.-]", "", "_".join(text.split())).strip("._")
