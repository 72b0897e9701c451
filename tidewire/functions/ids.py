"""Article ids: the UUID shape, normalisation and ids derived from the URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_SHAPE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid_shaped(c: Column) -> Column:
    return c.rlike(UUID_SHAPE)


def normalize_id(c: Column) -> Column:
    """Lower-case a UUID-shaped id; keep any other id as it is."""
    return F.when(is_uuid_shaped(c), F.lower(c)).otherwise(c)


def url_uuid(url: Column) -> Column:
    """The MD5 digest of the UTF-8 url in UUID layout; stable under retries."""
    h = F.md5(F.encode(url, "UTF-8"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
