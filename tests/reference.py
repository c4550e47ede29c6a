"""Plain-Python models of the feed rules, used as independent references."""

from __future__ import annotations

import datetime
import json
import re
import unicodedata

SHAPE = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} "
                   r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")


def parse_ts(s):
    if not isinstance(s, str) or not SHAPE.match(s):
        return None
    try:
        t = datetime.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _str(v):
    return v if isinstance(v, str) else None


def _kind(obj, key):
    if not isinstance(obj, dict) or key not in obj:
        return "missing"
    v = obj[key]
    if v is None:
        return "null"
    return "value" if isinstance(v, str) else "other"


def parse(value):
    """Parsed fields of one feed line, as a dict."""
    out = {"kind": None, "corrupt_record": None}
    try:
        doc = json.loads(value.strip(" \t\r\n"))
    except (ValueError, AttributeError):
        doc = None
    if not isinstance(doc, dict):
        out["corrupt_record"] = value
        return out
    if "delete" in doc:
        out["kind"] = "delete"
        return out
    if "limit" in doc:
        out["kind"] = "limit"
        return out
    out["kind"] = "message"
    user = doc.get("user") if isinstance(doc.get("user"), dict) else {}
    coords = doc.get("coordinates")
    point = coords.get("coordinates") if isinstance(coords, dict) else None
    ok = (isinstance(point, list) and len(point) == 2
          and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in point))
    out.update(
        id=_int(doc.get("id")), created_at=_str(doc.get("created_at")),
        ts=parse_ts(_str(doc.get("created_at"))), text=_str(doc.get("text")),
        text_kind=_kind(doc, "text"), reply_to=_int(doc.get("in_reply_to_user_id")),
        user_id=_int(user.get("id")), user_lang=_str(user.get("lang")),
        user_location=_str(user.get("location")), user_text=_str(user.get("text")),
        lon=float(point[0]) if ok else None, lat=float(point[1]) if ok else None,
        user_text_kind=_kind(user, "text"), user_location_kind=_kind(user, "location"),
    )
    return out


def chosen_text(p, field="text"):
    def rendered(value, kind):
        return value if kind == "value" else ("null" if kind == "null" else None)

    if field == "location":
        return rendered(p["user_location"], p["user_location_kind"])
    if p["text_kind"] == "missing":
        return rendered(p["user_text"], p["user_text_kind"])
    return rendered(p["text"], p["text_kind"])


def exact_words(text):
    """Exact-mode words, following the steps one by one."""
    if text is None:
        return []
    out = []
    for tok in re.split(r"[ \t\n\r\f]+", text):
        tok = re.sub(r"[ \t\n\x0b\f\r]", "", tok).lower()
        masked = []
        for ch in tok:
            if ord(ch) > 0xFFFF:
                masked.append("  ")
            else:
                masked.append(ch if unicodedata.category(ch).startswith("L") else " ")
        word = "".join(masked)
        if word:
            out.append(word)
    return out
