"""Salting for two-stage sketch aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SALT_BUCKETS = 1024


def sketch_salt() -> Column:
    """Return a salt to add to the grouping key in the first stage of a two-stage merge.

    Every task emits a sketch per group, so a single-stage merge would shuffle all of a group's
    sketches to one task. Salting by partition ID avoids this without creating additional sketches.
    """
    return F.pmod(F.spark_partition_id(), _SALT_BUCKETS)
