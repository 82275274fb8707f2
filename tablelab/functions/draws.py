"""Reproducible uniform draws that do not depend on partitioning.

``u = first 32 bits of md5(seed || ':' || key) / 2^32`` gives every row a
draw in [0, 1) that is the same whatever the number of partitions, the order
of rows or a task retry. Rows that must be drawn independently need a key that
tells them apart (for exact repeats: the key plus a copy number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A double in [0, 1) derived from ``seed`` and the given key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(k.cast("string"), F.lit("\\N")) for k in keys])
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(4294967296.0)


def whole_draw(seed: int, *keys: Column) -> Column:
    """A whole number from 0 to 2**60 - 1, drawn like :func:`uniform_draw` but from more bits."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(k.cast("string"), F.lit("\\N")) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
