"""Trace ID helpers. An ID is 32 lowercase hex digits, or all zeros if the trace is unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRACE_ID_LENGTH = 32
UNKNOWN_TRACE_ID = "0" * _TRACE_ID_LENGTH


def format_trace_id(trace_id: Column) -> Column:
    """Format a trace ID as it appears in events: lowercase and left-padded with zeros, but never truncated."""
    digits = F.lower(F.coalesce(trace_id, F.lit("")))
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(_TRACE_ID_LENGTH)), "0")


def normalize_trace_id(trace_id: Column) -> Column:
    """Lowercase a trace ID and strip the ``0x`` prefix added by the tracer."""
    return F.regexp_replace(F.lower(trace_id), r"\A0x", "")


def is_traced(trace_id: Column) -> Column:
    """Check that a trace ID is neither null nor ``UNKNOWN_TRACE_ID``. Never returns null."""
    return trace_id.isNotNull() & (trace_id != UNKNOWN_TRACE_ID)
