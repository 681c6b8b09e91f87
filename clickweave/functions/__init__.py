"""Column expressions shared by the jobs; all run inside the JVM."""

from clickweave.functions.checks import is_uuid_text, valid_click
from clickweave.functions.ordering import follows, floor_div
from clickweave.functions.text import credit_intent_message, json_string, short_session_message

__all__ = [
    "is_uuid_text", "valid_click", "follows", "floor_div",
    "credit_intent_message", "json_string", "short_session_message",
]
