"""Validity rules of the event model."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from clickweave.model import BUTTON, ELEMENTS, KINDS

# Hexadecimal digits grouped 8-4-4-4-12 by hyphens, any case, nothing around them.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid_text(c: Column) -> Column:
    """True when c is UUID text; NULL input gives false."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def valid_kind(kind: Column) -> Column:
    return F.coalesce(kind.isin(*KINDS), F.lit(False))


def valid_elem(kind: Column, elem: Column) -> Column:
    """A button needs a known element; other kinds ignore it."""
    return (kind != F.lit(BUTTON)) | F.coalesce(elem.isin(*ELEMENTS), F.lit(False))


def valid_click(user_id: Column, kind: Column, elem: Column, ts_ms: Column) -> Column:
    """The whole rule for one typed click."""
    return (is_uuid_text(user_id) & valid_kind(kind)
            & F.coalesce(valid_elem(kind, elem), F.lit(False)) & ts_ms.isNotNull())
