"""Convert Python values to SQL literals."""

import json
from collections.abc import Iterable
from datetime import datetime


def text_literal(text: str) -> str:
    """Return an escaped string literal. `${` is also escaped to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def array_literal(elements: Iterable, element_type: str = "string") -> str:
    """Return a constant array, encoded as one JSON string so that long lists do not bloat the query plan."""
    return f"from_json({text_literal(json.dumps(list(elements)))}, 'array<{element_type}>')"


def time_literal(timestamp: datetime) -> str:
    """Return a `TIMESTAMP_NTZ` literal for a UTC datetime."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
