"""Brute-force, row-at-a-time statements of the decoding and routing rules.

These are deliberately simple Python versions used only to check the
Spark jobs on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WS = " \t\n\r"
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
LOWER_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
HEX32 = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
ACCEPTED = re.compile(rf"\{{{HEX32}\}}|{HEX32}")


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def first_value(text):
    """(ok, value, rest) for the first JSON value of text."""
    if text is None:
        return False, None, ""
    s = text.lstrip(WS)
    try:
        value, end = _DECODER.raw_decode(s)
    except (ValueError, _Bad, RecursionError):
        return False, None, ""
    return True, value, s[end:]


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX


def is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def decode_recipe(body):
    ok, v, _ = first_value(body)
    if not ok or not (v is None or isinstance(v, dict)):
        return None
    v = v or {}
    out = {}
    for f in ("title", "description", "instructions", "author_id"):
        x = v.get(f)
        if x is not None and not isinstance(x, str):
            return None
        out[f] = "" if x is None else x
    for f in ("prep_time_min", "calories", "budget_tier"):
        x = v.get(f)
        if x is not None and not is_int(x):
            return None
        out[f] = 0 if x is None else x
    ing = v.get("ingredients")
    if ing is None:
        out["ingredients"] = None
        return out
    if not isinstance(ing, list):
        return None
    elements = []
    for e in ing:
        if e is None:
            elements.append(None)
            continue
        if not isinstance(e, dict):
            return None
        el = {}
        for f in ("name", "unit", "category"):
            x = e.get(f)
            if x is not None and not isinstance(x, str):
                return None
            el[f] = "" if x is None else x
        a = e.get("amount")
        if a is not None and not is_num(a):
            return None
        el["amount"] = 0.0 if a is None else float(a)
        elements.append(el)
    out["ingredients"] = elements
    return out


def decode_like_body(body):
    ok, v, _ = first_value(body)
    if not ok or not (v is None or isinstance(v, dict)):
        return None
    v = v or {}
    out = {}
    for f in ("recipe_id", "user_id"):
        x = v.get(f)
        if x is not None and not isinstance(x, str):
            return None
        out[f] = "" if x is None else x
    return out


def valid_like(body):
    d = decode_like_body(body)
    return (d is not None and bool(LOWER_UUID.fullmatch(d["recipe_id"]))
            and bool(LOWER_UUID.fullmatch(d["user_id"])))


def decode_event(value: bytes):
    text = value.decode("utf-8", errors="replace") if value is not None else None
    ok, v, rest = first_value(text)
    if not ok or rest.strip(WS) != "" or not (v is None or isinstance(v, dict)):
        return None
    v = v or {}
    out = {}
    for f in ("recipe_id", "user_id", "action"):
        x = v.get(f)
        if x is not None and not isinstance(x, str):
            return None
        out[f] = "" if x is None else x
    t = v.get("timestamp")
    if t is not None and not is_int(t):
        return None
    out["timestamp"] = 0 if t is None else t
    return out


RFC3339 = re.compile(r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})")


def parse_rfc3339(s):
    m = RFC3339.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, off = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        if off in ("Z", "z"):
            tz = dt.timezone.utc
        else:
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), micro, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def decode_versioned(value: bytes):
    text = value.decode("utf-8", errors="replace") if value is not None else None
    ok, v, rest = first_value(text)
    if not ok or rest.strip(WS) != "" or not isinstance(v, dict):
        return None
    out = {}
    for key, name in (("event_id", "event_id"), ("user-id", "user_id"), ("recipe-id", "recipe_id")):
        x = v.get(key)
        if x is not None and not isinstance(x, str):
            return None
        out[name] = "" if x is None else x
    t = v.get("timestamp")
    if t is not None and not isinstance(t, str):
        return None
    if t is None:
        out["event_time"] = None
    else:
        parsed = parse_rfc3339(t)
        if parsed is None:
            return None
        out["event_time"] = parsed
    md = v.get("metadata")
    if md is not None and not isinstance(md, dict):
        return None
    md = md or {}
    for f in ("source", "session_id"):
        x = md.get(f)
        if x is not None and not isinstance(x, str):
            return None
        out[f] = "" if x is None else x
    return out


def canonical_uuid(s):
    if s is None or not ACCEPTED.fullmatch(s):
        return None
    h = re.sub(r"[{}\-]", "", s).lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def lenient_long(text):
    if text is None:
        text = "0"
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return 0
    v = int(text)
    return max(LONG_MIN, min(LONG_MAX, v))


def retry_count(headers):
    matching = [h for h in (headers or []) if h["key"] == "x-retry-count"]
    if not matching:
        return 0
    value = matching[-1]["value"]
    if value is None:
        return 0
    return lenient_long(bytes(value).decode("utf-8", errors="replace"))


def settle(n, failed_at):
    """Simulate retry rounds of a message that always fails."""
    retries, total = 0, 0
    while n < 3:
        n += 1
        total += 2 ** n if n >= 0 else 0
        retries += 1
    return retries, total, failed_at + dt.timedelta(seconds=total)


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _too_long(s, n):
    return len(s.rstrip(" ")) > n


def violations(d):
    """Set of (field, rule) column-limit violations of a decoded, valid request."""
    out = set()
    ing = d["ingredients"]
    if _too_long(d["title"], 255):
        out.add(("title", "length"))
    for f, n in (("name", 100), ("category", 50), ("unit", 20)):
        if any(_too_long(e[f], n) for e in ing):
            out.add((f"ingredients.{f}", "length"))
    for f in ("title", "description", "instructions"):
        if "\x00" in d[f]:
            out.add((f, "nul"))
    for f in ("name", "unit", "category"):
        if any("\x00" in e[f] for e in ing):
            out.add((f"ingredients.{f}", "nul"))
    for f in ("prep_time_min", "calories"):
        if not INT_MIN <= d[f] <= INT_MAX:
            out.add((f, "range"))
    if canonical_uuid(d["author_id"]) is None:
        out.add(("author_id", "uuid"))
    if any(abs(e["amount"]) >= 1e20 for e in ing):
        out.add(("ingredients.amount", "decimal"))
    return out


def recipe_valid(d):
    return (d is not None and d["title"] != "" and d["instructions"] != ""
            and d["author_id"] != "" and d["budget_tier"] in (1, 2, 3)
            and d["ingredients"] is not None)


def ingredients_valid(d):
    return all(e is not None and e["name"] != "" and e["amount"] != 0 for e in d["ingredients"])


def outcome(body):
    d = decode_recipe(body)
    if not recipe_valid(d) or not ingredients_valid(d):
        return "invalid"
    names = [e["name"] for e in d["ingredients"]]
    if violations(d) or len(names) != len(set(names)):
        return "constraint"
    return "created"


def new_ingredient_categories(requests, stored_names):
    """{name: (category, received_at)} of names first used by created requests."""
    first = {}
    for seq, received_at, body in sorted(requests, key=lambda r: r[0]):
        if outcome(body) != "created":
            continue
        for e in decode_recipe(body)["ingredients"]:
            if e["name"] not in stored_names and e["name"] not in first:
                first[e["name"]] = (e["category"], received_at)
    return first
