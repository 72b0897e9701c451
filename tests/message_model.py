"""A plain-Python model of the message rules, independent of Spark, for small tables.

It reads the envelope rows with pyarrow and applies the parsing, typing and
validation rules row by row, so the Spark jobs can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

WIRE = ("id", "title", "description", "author", "url", "published", "category", "language",
        "tags", "processing_timestamp")
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INSTANT = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
                     r"(?: ?(Z|[+-]\d{2}:?\d{2}))?")
UTC = dt.timezone.utc


def load_messages(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        for c in ("key", "value"):
            r[c] = None if r[c] is None else bytes(r[c]).decode("utf-8")
        ts = r["timestamp"]
        r["timestamp"] = ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
    return rows


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Raw):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


class Raw(str):
    """A JSON number kept as written."""


def parse(value):
    """(status, fields) of one message value."""
    if value is None or value == "":
        return "empty", {}
    try:
        obj = json.loads(value, parse_int=Raw, parse_float=Raw)
    except ValueError:
        try:
            obj = json.loads(value.replace("'", '"'), parse_int=Raw, parse_float=Raw)
        except ValueError:
            return "corrupt", {}
    if not isinstance(obj, dict):
        return "corrupt", {}
    return "ok", {f: _text(obj.get(f)) for f in WIRE}


def instant(text):
    if text is None:
        return None
    m = INSTANT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone in (None, "Z"):
        return t.replace(tzinfo=UTC)
    sign = 1 if zone[0] == "+" else -1
    digits = zone[1:].replace(":", "")
    offset = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return (t - sign * offset).replace(tzinfo=UTC)


def tags(text):
    if text is None:
        return None
    if text.startswith("["):
        try:
            v = json.loads(text)
        except ValueError:
            return None
        return [None if x is None else _text(x) for x in v] if isinstance(v, list) else None
    return [t.strip(" ") for t in text.split(",") if t.strip(" ") != ""]


def norm_id(i):
    return i.lower() if i is not None and UUID.fullmatch(i) else i


def typed(msg: dict, as_of, check_uuid=True) -> dict:
    status, f = parse(msg["value"])
    row = {"key": msg["key"], "partition": msg["partition"], "offset": msg["offset"],
           "timestamp": msg["timestamp"], "parse_status": status, "value": msg["value"]}
    row.update({
        "id": norm_id(f.get("id")), "title": f.get("title"), "description": f.get("description"),
        "author": f.get("author"), "url": f.get("url"), "published": instant(f.get("published")),
        "published_text": f.get("published"), "category": f.get("category"),
        "processing_timestamp": instant(f.get("processing_timestamp")),
        "language": f.get("language"), "tags": tags(f.get("tags"))})
    errors = []
    if status != "ok":
        errors = ["corrupt_json"]
    else:
        if row["id"] is None:
            errors.append("missing_id")
        elif check_uuid and not UUID.fullmatch(row["id"]):
            errors.append("bad_id")
        for c in ("title", "description", "url"):
            if row[c] is None:
                errors.append(f"missing_{c}")
        if row["published_text"] is None:
            errors.append("missing_published")
        elif row["published"] is None:
            errors.append("bad_published")
        if row["language"] is None:
            errors.append("missing_language")
    row["errors"] = errors
    if not errors:
        row["tags"] = row["tags"] if row["tags"] is not None else []
        row["processing_timestamp"] = row["processing_timestamp"] or as_of
    return row


def distinct(rows, key=("partition", "offset")):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def arrival(r):
    return (r["timestamp"], r["partition"], r["offset"])
