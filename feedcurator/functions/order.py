"""Version order as a comparable struct.

Spark orders structs field by field with null below any value, so comparing or
taking the ``max`` of a struct of the version columns follows "newest first,
nulls last" order without a window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcurator.spec import FeedSpec


def version_struct(spec: FeedSpec, columns) -> Column:
    """Struct of the version columns present in ``columns`` (e.g. source time, ingest time)."""
    return F.struct(*[F.col(c).alias(c) for c in spec.version if c in columns])
