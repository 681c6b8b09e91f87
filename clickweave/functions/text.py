"""Text rendering: alert messages and JSON fragments."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from clickweave.model import CREDIT_INTENT_MESSAGE, SHORT_SESSION_MESSAGE


def short_session_message(user_id: Column, gap_ms: Column) -> Column:
    """'User: <id> spent just <n> seconds', n the whole seconds of the gap."""
    return F.format_string(SHORT_SESSION_MESSAGE, user_id, F.floor(gap_ms / 1000).cast("long"))


def credit_intent_message(user_id: Column) -> Column:
    """The message joined from its parts, as formatting costs far more than finding a pair."""
    before, after = CREDIT_INTENT_MESSAGE.split("%s")
    return F.concat(F.lit(before), F.coalesce(user_id, F.lit("null")), F.lit(after))


def json_string(c: Column) -> Column:
    """c as a JSON string literal, quotes and escapes included, non-ASCII kept."""
    wrapped = F.to_json(F.array(c))
    return F.regexp_replace(F.regexp_replace(wrapped, r"\A\[", ""), r"\]\z", "")


def wrapped_json(text: Column) -> Column:
    """JSON text as the first element of an array that ends in the text's hash,
    parsed to a VARIANT. Spark's parser ignores what follows the first JSON value;
    wrapped, such text breaks the array or moves the hash, which is_one_object sees."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_one_object(text: Column, wrapped: Column) -> Column:
    """Whether the text is exactly one JSON object: it opens with a brace and the
    array of wrapped_json has the text's hash right behind its first value."""
    opens = text.rlike(r"\A[ \t\n\r]*\{")
    return F.coalesce(opens & (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)), F.lit(False))
