"""Bronze layer: each raw feed kept exactly as delivered, plus lineage and load time.

Nothing is trimmed, re-cased, parsed or dropped; repeated rows stay and rows
with a NULL required key stay. ``source_file`` names the file each row came in
(the order feed's ``landing_file``) and ``ingested_at`` is one load time for
the whole run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.sources.feeds import FeedSpec


def audit_time(at: datetime | None = None) -> Column:
    """A fixed run time when given, else the query's current timestamp (one value per query)."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def bronze_table(feed: DataFrame, spec: FeedSpec, loaded_at: datetime | None = None) -> DataFrame:
    """The feed's declared data columns, then ``source_file`` and ``ingested_at``."""
    return feed.select(*[F.col(c) for c in spec.data_columns],
                       F.col(spec.lineage[0]).alias("source_file"),
                       audit_time(loaded_at).alias("ingested_at"))
