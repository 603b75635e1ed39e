"""Column expressions that judge and read JSON payloads, all evaluated in the JVM.

Spark's JSON reader is lenient: it stops after the first value and ignores
whatever follows, and it turns numbers into text when a string is asked for.
The expressions here close both gaps without leaving whole-stage code
generation for Python:

* A payload is exactly one JSON value when it parses both as the only element
  of ``[payload]`` and as the value of ``{"v":payload}``. Text after the value
  must begin with ``,`` or ``]`` to survive the first wrapping and with ``,`` or
  ``}`` to survive the second, and a ``,`` adds an element to the array, so only
  white space can follow a value that passes both.
* String members are read as VARIANT and kept only when their variant type is
  STRING, so ``{"Event":5}`` has no string ``Event``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reader options for strict JSON: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed_json"
REASON_MISSING_EVENT = "missing_event"


def variant_string(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def variant_whole_number(v: Column) -> Column:
    """A VARIANT holding a JSON integer as a long; null for text, fractions and other types."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))


def judge_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason``, why a payload cannot be logged, and ``event_name``, its Event when there is no reason.

    ``empty``: null or zero length; ``malformed_json``: not exactly one JSON
    value; ``missing_event``: valid JSON that is not an object with a string
    ``Event`` member (names are case-sensitive).

    Inside a ``CASE WHEN`` Spark evaluates a repeated sub-expression once per
    branch, so the three parses are first projected as columns of their own;
    the optimizer keeps that projection because the parses are not cheap.
    """
    p = F.col(payload)
    parsed = df.select(
        "*",
        F.from_json(F.concat(F.lit("["), p, F.lit("]")), "array<string>", STRICT).alias("_as_array"),
        F.from_json(F.concat(F.lit('{"v":'), p, F.lit("}")), "v string, _corrupt_record string", STRICT).alias(
            "_as_member"
        ),
        F.from_json(p, "`Event` variant", STRICT)["Event"].alias("_event"),
    )
    single = (
        F.col("_as_array").isNotNull()
        & (F.size("_as_array") == 1)
        & F.col("_as_member").isNotNull()
        & F.col("_as_member._corrupt_record").isNull()
    )
    name = variant_string(F.col("_event"))
    reason = (
        F.when(p.isNull() | (F.length(p) == 0), F.lit(REASON_EMPTY))
        .when(~single, F.lit(REASON_MALFORMED))
        .when(name.isNull(), F.lit(REASON_MISSING_EVENT))
    )
    judged = parsed.select("*", reason.alias("reason"), name.alias("_name"))
    out = judged.withColumn("event_name", F.when(F.col("reason").isNull(), F.col("_name")))
    return out.drop("_as_array", "_as_member", "_event", "_name")
