"""Tag lists sent as a JSON array in text or as a comma list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tags(text: Column) -> Column:
    """A JSON array for text starting with '[', else comma-split, trimmed, blanks dropped."""
    as_json = F.from_json(text, "array<string>")
    as_list = F.filter(F.transform(F.split(text, ","), lambda t: F.trim(t)), lambda t: t != "")
    return F.when(text.isNull(), F.lit(None)).when(text.startswith("["), as_json).otherwise(as_list)
