"""HS256 JSON Web Tokens built from native column functions.

Spark has no HMAC function, so HMAC-SHA256 follows RFC 2104 with two ``sha2``
calls: the key is padded to the 64-byte block on the driver and XOR-ed with the
inner and outer pad bytes; each row then hashes ``ipad || message`` and
``opad || inner digest``. The pads are key material and show up in query plans
and event logs, so these jobs suit offline processing, not live serving.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions.timefmt import epoch_seconds

HEADER_JSON = '{"alg":"HS256","typ":"JWT"}'
# Three base64url segments separated by dots, nothing else (no padding, no white space).
_COMPACT = r"^[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]*\z"
_BLOCK = 64


def _pads(key: str) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in raw), bytes(b ^ 0x5C for b in raw)


def b64url_encode_literal(text: str) -> str:
    """Base64url without padding of a constant text, computed on the driver."""
    return base64.urlsafe_b64encode(text.encode("utf-8")).rstrip(b"=").decode("ascii")


STANDARD_HEADER_SEGMENT = b64url_encode_literal(HEADER_JSON)


def hmac_sha256(key: str, message: Column) -> Column:
    """Binary HMAC-SHA256 of a binary column under ``key`` (UTF-8 bytes)."""
    ipad, opad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256))


def b64url_encode(data: Column) -> Column:
    """Base64url without padding or line breaks, of a binary column."""
    return F.translate(F.regexp_replace(F.base64(data), r"[\r\n=]", ""), "+/", "-_")


def b64url_decode(segment: Column) -> Column:
    """Binary from unpadded base64url text; null when it is not valid."""
    padded = F.concat(
        F.translate(segment, "-_", "+/"),
        F.repeat(F.lit("="), (F.lit(4) - F.length(segment) % 4) % 4),
    )
    return F.try_to_binary(padded, F.lit("base64"))


def sign(payload_json: Column, key: str) -> Column:
    """A compact HS256 token for the payload JSON text."""
    signing_input = F.concat(
        F.lit(STANDARD_HEADER_SEGMENT), F.lit("."),
        b64url_encode(F.encode(payload_json, "UTF-8")),
    )
    signature = b64url_encode(hmac_sha256(key, F.encode(signing_input, "UTF-8")))
    return F.concat(signing_input, F.lit("."), signature)


def add_checks(df: DataFrame, token: str, ts: str, key: str, prefix: str = "tok_") -> DataFrame:
    """Add every check of HS256 verification to ``df`` as its own column.

    Added columns (``prefix`` + name), all null-safe and never raising:
      well_formed  three base64url segments; header and payload decode to JSON objects
      alg_ok       header ``alg`` is the string HS256
      signature_ok the third segment decodes to the HMAC of the first two
      exp          payload ``exp`` when it is a JSON integer, else null
      exp_ok       no ``exp``, or an integer ``exp`` with ts (read as UTC) strictly before it
      user         payload ``user``: string unchanged, other values as compact JSON
      reason       first failing check: malformed, bad_algorithm, bad_signature,
                   expired, else valid; null when there is no token
      valid        all checks pass

    The checks are added in stages (segments, decoded JSON, checks, verdict)
    so each stage stays a small expression for code generation.
    """
    p = prefix
    parts = F.split(F.col(token), r"\.", -1)
    staged = df.select(
        "*",
        F.try_element_at(parts, F.lit(1)).alias(p + "seg_h"),
        F.try_element_at(parts, F.lit(2)).alias(p + "seg_p"),
        F.try_element_at(parts, F.lit(3)).alias(p + "seg_s"),
        F.col(token).rlike(_COMPACT).alias(p + "three"),
    )
    seg_h, seg_p, seg_s = F.col(p + "seg_h"), F.col(p + "seg_p"), F.col(p + "seg_s")
    # Almost every token carries the standard header segment; only other
    # headers are decoded and parsed.
    standard = F.coalesce(seg_h == F.lit(STANDARD_HEADER_SEGMENT), F.lit(False))
    shaped = F.coalesce(F.col(p + "three"), F.lit(False))
    # Tokens failing the shape test are malformed whatever they decode to, so
    # they are neither decoded, parsed nor hashed.
    staged = staged.select(
        "*",
        standard.alias(p + "standard_header"),
        F.when(shaped & ~standard, F.try_validate_utf8(b64url_decode(seg_h).cast("string"))).alias(p + "header_text"),
        F.when(shaped, F.try_validate_utf8(b64url_decode(seg_p).cast("string"))).alias(p + "payload_text"),
        F.when(shaped, b64url_decode(seg_s) == hmac_sha256(key, F.encode(F.concat(seg_h, F.lit("."), seg_p), "UTF-8")))
        .alias(p + "sig_match"),
    )
    staged = J.with_parsed(staged, F.col(p + "header_text"), p + "header")
    staged = J.with_parsed(staged, F.col(p + "payload_text"), p + "payload")
    header, payload = F.col(p + "header"), F.col(p + "payload")
    staged = J.with_members(staged, p + "header", {p + "alg": "alg"})
    staged = J.with_members(staged, p + "payload", {p + "exp_value": "exp", p + "user_value": "user"})
    exp_value = F.col(p + "exp_value")
    staged = staged.select(
        "*",
        F.coalesce(F.col(p + "three") & (F.col(p + "standard_header") | J.is_object(header))
                   & J.is_object(payload),
                   F.lit(False)).alias(p + "well_formed"),
        (F.col(p + "standard_header")
         | F.coalesce(J.as_string_only(F.col(p + "alg")) == F.lit("HS256"), F.lit(False))).alias(p + "alg_ok"),
        F.coalesce(F.col(p + "sig_match"), F.lit(False)).alias(p + "signature_ok"),
        exp_value.isNull().alias(p + "no_exp"),
        J.as_integer(exp_value).alias(p + "exp"),
        J.as_text(F.col(p + "user_value"), J.member_text(F.col(p + "payload_text"), "user")).alias(p + "user"),
    )
    exp_ok = F.coalesce(F.col(p + "no_exp") | (epoch_seconds(F.col(ts)) < F.col(p + "exp")), F.lit(False))
    staged = staged.withColumn(p + "exp_ok", exp_ok)
    reason = (
        F.when(F.col(token).isNull(), F.lit(None).cast("string"))
        .when(~F.col(p + "well_formed"), "malformed")
        .when(~F.col(p + "alg_ok"), "bad_algorithm")
        .when(~F.col(p + "signature_ok"), "bad_signature")
        .when(~F.col(p + "exp_ok"), "expired")
        .otherwise("valid")
    )
    staged = staged.withColumn(p + "reason", reason)
    staged = staged.withColumn(p + "valid", F.coalesce(F.col(p + "reason") == "valid", F.lit(False)))
    return staged.drop(p + "seg_h", p + "seg_p", p + "seg_s", p + "three", p + "standard_header", p + "header",
                       p + "payload", p + "header_text", p + "payload_text", p + "alg", p + "exp_value", p + "user_value",
                       p + "sig_match", p + "no_exp")
