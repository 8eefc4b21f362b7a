"""What the shop has stored about given customers, and the tables without it.

Customers are given by name, as a short list; names are compared as exact text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import jsonvalue as J
from shopflow.functions.tokens import b64url_decode
from shopflow.operators.auth import bearer_token, session_claims
from shopflow.operators.orders import order_request_validate, single_order_intake
from shopflow.sources.order_log import order_log_read, with_elements


def _spellings(user: str) -> set[str]:
    """The name as it is and as JSON texts may escape it."""
    escaped = json.dumps(user)[1:-1]
    return {user, escaped, re.sub(r"\\u[0-9a-f]{4}", lambda m: "\\u" + m[0][2:].upper(), escaped)}


def _contains_any(text: Column, parts: Sequence[str]) -> Column:
    return F.coalesce(reduce(Column.__or__, [text.contains(part) for part in parts], F.lit(False)), F.lit(False))


def _token_users(requests: DataFrame) -> DataFrame:
    """request_id and the user that each token names, whether the token is genuine or not."""
    segment = F.rtrim(F.try_element_at(F.split(bearer_token(F.col("authorization")), r"\."), F.lit(2)), F.lit("="))
    payload = F.when(segment.rlike(r"^[A-Za-z0-9_-]+\z"), F.try_validate_utf8(b64url_decode(segment).cast("string")))
    parsed = J.with_parsed(requests.select("request_id", payload.alias("_text")), F.col("_text"), "_payload")
    user = J.as_text(J.member(F.col("_payload"), "user"), J.member_text(F.col("_text"), "user"))
    return parsed.select("request_id", F.when(J.is_object(F.col("_payload")), user).alias("user"))


def requests_of(users: Sequence[str], requests: DataFrame, logins: DataFrame, bulk_requests: DataFrame, single_requests: DataFrame) -> DataFrame:
    """The distinct ids of requests that belong to ``users``.

    A request is theirs if its token or body names one of them as the user, or if the body holds
    such a name between quotes, which also finds other keys and bodies that can't be parsed.
    """
    named = [_token_users(requests), session_claims(logins), order_request_validate(bulk_requests), single_order_intake(single_requests)]
    quoted = [f"{quote}{name}{quote}" for user in users for name in sorted(_spellings(user)) for quote in "\"'"]
    found = [df.where(F.col("user").isin(*users)).select("request_id") for df in named]
    found += [df.where(_contains_any(F.col("body"), quoted)).select("request_id") for df in (logins, bulk_requests, single_requests)]
    return reduce(DataFrame.union, found).distinct()


def unreadable_files_naming(files: DataFrame, users: Sequence[str]) -> DataFrame:
    """Log files that hold one of the names but aren't a JSON array, so that nothing can be cut out of them."""
    named = files.where(_contains_any(F.col("content"), [name for user in users for name in sorted(_spellings(user))]))
    return named.join(with_elements(named).select("file_name"), "file_name", "left_anti").select(*files.columns)


def without_orders_of(files: DataFrame, users: Sequence[str]) -> DataFrame:
    """Log files without the orders of ``users``.

    A file's other elements keep their sequence and values. Files without such an order stay as they were written.
    """
    theirs = order_log_read(files.select("file_name", "content")).where(F.col("user").isin(*users))
    marked = files.join(theirs.groupBy("file_name").agg(F.collect_set("pos").alias("_erased")), "file_name", "left")
    elements = with_elements(marked.where(F.col("_erased").isNotNull()))
    both = F.slice(F.arrays_zip("_values", "_texts"), F.lit(1), F.size("_values") - 1)
    kept = F.filter(both, lambda e, pos: ~F.array_contains("_erased", pos))
    written = F.transform(kept, lambda e: F.when(F.schema_of_variant(e["_values"]) == "STRING", F.to_json(e["_values"]))
                          .otherwise(F.coalesce(e["_texts"], F.lit("null"))))
    rewritten = elements.withColumn("content", F.concat(F.lit("["), F.array_join(written, ","), F.lit("]")))
    return marked.where(F.col("_erased").isNull()).select(*files.columns).union(rewritten.select(*files.columns))
