"""Repair of damaged click records.

Producers send ids with stray white space, kinds in the wrong case, quoted or missing
times. What such a record meant is often beyond doubt; it is put right here and judged
by the same checks as any other record. Valid records come out as decoding gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickweave.functions.checks import is_uuid_text
from clickweave.model import ELEMENTS, KINDS
from clickweave.sources.topic import checked_fields, first_error, parse_payloads

# White space as Unicode defines it. The look-behind lets a run at the end be tried
# once, not from each of its characters.
SPACE = r"\p{IsWhite_Space}"
OUTER_SPACE = rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def known_name(text: Column, names: tuple[str, ...]) -> Column:
    """The one of ``names`` that text is, whatever its case and outer white space; else NULL."""
    plain = F.lower(trimmed(text))
    return F.coalesce(*[F.when(plain == name.lower(), F.lit(name)) for name in names])


def repair_payloads(records: DataFrame, keep: list[str]) -> DataFrame:
    """Typed click fields of topic records, repaired where that is possible.

    Returns ``keep`` plus user_id, kind, elem, ts_ms, error and repaired. error is what
    is still wrong after the repair; repaired marks records that were invalid and no
    longer are. Only payloads that are one JSON object can be repaired:

    * white space around user_id, kind and elem goes, and the case of kind and elem;
    * the record's key stands in for a user_id that is none;
    * quoted digits are a time; where ts_ms is no time at all, the record's own
      timestamp stands in if the producer set it (timestampType 0).
    """
    fields = parse_payloads(records, [*keep, *(c for c in ("key", "timestamp", "timestampType") if c not in keep)])
    user, has_time = trimmed(F.col("_user")), F.col("_ts_type") == "BIGINT"
    quoted = (F.col("_ts_type") == "STRING") & F.col("_ts_text").rlike(r"\A[0-9]+\z")
    time = F.coalesce(F.when(has_time, F.col("_ts")), F.when(quoted, F.col("_ts_text").try_cast("bigint")),
                      F.when(F.col("timestampType") == 0, F.unix_millis("timestamp")))
    before = first_error(F.col("_user"), F.col("_kind"), F.col("_elem"), has_time)
    mended = fields.select(
        *keep, "_null", "_obj", before.alias("_before"),
        F.when(is_uuid_text(user), user).otherwise(F.col("key").cast("string")).alias("_user"),
        known_name(F.col("_kind"), KINDS).alias("_kind"), known_name(F.col("_elem"), ELEMENTS).alias("_elem"),
        time.alias("_ts"))
    after = first_error(F.col("_user"), F.col("_kind"), F.col("_elem"), F.col("_ts").isNotNull())
    checked = checked_fields(mended.withColumn("error", after), [*keep, "_before"])
    return checked.withColumn("repaired", F.col("error").isNull() & F.col("_before").isNotNull()).drop("_before")
