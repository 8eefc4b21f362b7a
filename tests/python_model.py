"""Independent row-at-a-time implementation of the shop's rules, in plain
Python (json, hmac, base64), used to check the Spark jobs."""

from __future__ import annotations

import base64
import binascii
import calendar
import hashlib
import hmac
import json
import re

_MISSING = object()


def parse_body(text):
    """The JSON value of ``text`` if it is exactly one value, else _MISSING."""
    if text is None:
        return _MISSING
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        return _MISSING


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def validate(body):
    """(status, user) of an order request body."""
    v = parse_body(body)
    if v is _MISSING or not isinstance(v, dict):
        return 422, None
    if "user" not in v:
        return 400, None
    return 200, as_text(v["user"])


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def single_order(body):
    status, user = validate(body)
    if status != 200:
        return status, None, None, None
    v = parse_body(body)
    product = as_text(v.get("product"))
    price = v.get("price")
    return status, user, product, price if is_int(price) else None


def epoch_seconds(ts):
    return calendar.timegm(ts.timetuple())


def claims(body, ts, ttl=3600):
    v = parse_body(body)
    if v is _MISSING or not isinstance(v, dict):
        return 422, None, None
    user = as_text(v["username"]) if "username" in v else "guest"
    return 200, user, epoch_seconds(ts) + ttl


def bearer(header):
    if header is None or header == "":
        return None
    if header.startswith("Bearer "):
        return header[7:]
    return header


def _b64(seg):
    if not re.fullmatch(r"[A-Za-z0-9_-]*", seg):
        return None
    try:
        return base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4))
    except (binascii.Error, ValueError):
        return None


def _json_object(raw):
    if raw is None:
        return None
    try:
        v = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def token_reason(token, ts, key: str):
    """First failing check of a token, or 'valid'; None without a token."""
    if token is None:
        return None, None
    parts = token.split(".")
    if len(parts) != 3:
        return "malformed", None
    header, payload = _json_object(_b64(parts[0])), _json_object(_b64(parts[1]))
    sig = _b64(parts[2])
    if header is None or payload is None or sig is None:
        return "malformed", None
    user = as_text(payload.get("user"))
    if header.get("alg") != "HS256":
        return "bad_algorithm", user
    expected = hmac.new(key.encode(), f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    if sig != expected:
        return "bad_signature", user
    if "exp" in payload:
        exp = payload["exp"]
        if not is_int(exp):
            return "expired", user
        micros = epoch_seconds(ts) * 1_000_000 + ts.microsecond
        if not micros < exp * 1_000_000:
            return "expired", user
    return "valid", user


def url_path(url):
    rest = re.sub(r"^[^:/?#]*://[^/?#]*", "", url)
    path = re.match(r"[^?#]*", rest).group(0)
    return path or "/"


def authorize(url, header, ts, key):
    path = url_path(url)
    if path in ("/api/auth/login", "/favicon.ico"):
        return path, "public"
    token = bearer(header)
    if token is None:
        return path, "missing"
    reason, _ = token_reason(token, ts, key)
    return path, "ok" if reason == "valid" else "invalid"


_TS_TEXT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\Z")


def parse_timestamp(text):
    import datetime as dt

    if not isinstance(text, str) or not _TS_TEXT.match(text):
        return None
    base, _, frac = text.partition(".")
    try:
        value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


def stored_orders(file_name, content):
    """(file_name, pos, order dict) for each object element of a log file."""
    if content is None:
        return []
    try:
        value = json.loads(content)
    except (ValueError, RecursionError):
        return []
    if not isinstance(value, list):
        return []
    return [(file_name, pos, o) for pos, o in enumerate(value) if isinstance(o, dict)]


def order_row(o):
    bulk = "products" in o
    items = o.get("products")
    return (
        "bulk" if bulk else "single",
        as_text(o.get("user")),
        o.get("product") if isinstance(o.get("product"), str) else None,
        o.get("price") if is_int(o.get("price")) else None,
        len(items) if bulk and isinstance(items, list) else None,
        o.get("total_price") if is_int(o.get("total_price")) else None,
        as_text(o.get("timestamp")),
    )
