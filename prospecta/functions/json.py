"""JSON path extraction that never fails a query on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_variant(c) -> Column:
    """Parse JSON text to a VARIANT; NULL for NULL, empty or invalid text.

    Unlike ``get_json_object``, a truncated document is rejected as a whole
    rather than read up to the point where it breaks.
    """
    return F.try_parse_json(_col(c))


def json_text(c, path: str, parsed: bool = False) -> Column:
    """Text at a case-sensitive JSON path such as ``$.a.b``.

    Numbers come back as their digits; JSON null, a missing key and invalid
    JSON give NULL. Pass ``parsed=True`` when ``c`` already is a VARIANT so
    several paths share one parse.
    """
    v = _col(c) if parsed else json_variant(c)
    return F.try_variant_get(v, path, "string")
