"""Column expressions that read recogniser replies.

A reply is an HTTP status and a body. An ok reply has status 200 and a JSON
object body with a ``transcription`` key holding a string or null. The body is
read as a string map, which tells a broken body (null map), a missing key and a
null text apart. Every other reply gets an error kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELD = "transcription"

# Error kinds of a recogniser reply, in the order they are tested.
TIMEOUT = "timeout"
RATE_LIMITED = "rate_limited"
SERVER_ERROR = "server_error"
CLIENT_ERROR = "client_error"
INVALID_JSON = "invalid_json"
MISSING_FIELD = "missing_field"

# Kinds worth re-sending: no reply, 429 and 5xx.
RETRYABLE_KINDS = (TIMEOUT, RATE_LIMITED, SERVER_ERROR)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_replies(df: DataFrame, status: str = "http_status", body: str = "body", text: str = "text",
                 kind: str = "error_kind") -> DataFrame:
    """Adds the ``text`` and error ``kind`` of every reply; ``kind`` is null for an ok reply.

    The parser ignores what follows a first value. A body is therefore read as
    the only element of an array and as the only field of an object, and is a
    JSON object when both hold exactly one. Each reading is a column of its
    own, which Spark evaluates once however often later columns use it.
    """
    s, ok_body = _col(status), F.when(_col(status) == 200, _col(body))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), ok_body, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"o":'), ok_body, F.lit("}")), "map<string,map<string,string>>", strict)
    whole = (F.size("_listed") == 1) & (F.size("_held") == 1)
    fields = df.withColumns({"_listed": listed, "_held": held}).withColumn("_fields", F.when(whole, F.get("_listed", F.lit(0))))
    m = F.col("_fields")
    kinds = (F.when(s.isNull(), F.lit(TIMEOUT))
             .when(s == 429, F.lit(RATE_LIMITED))
             .when(s.between(500, 599), F.lit(SERVER_ERROR))
             .when(s != 200, F.lit(CLIENT_ERROR))
             .when(m.isNull(), F.lit(INVALID_JSON))
             .when(~F.map_contains_key(m, TEXT_FIELD), F.lit(MISSING_FIELD)))
    return fields.withColumns({text: F.element_at(m, F.lit(TEXT_FIELD)), kind: kinds}).drop("_listed", "_held", "_fields")


def is_retryable(kind: str | Column) -> Column:
    return _col(kind).isin(*RETRYABLE_KINDS)
