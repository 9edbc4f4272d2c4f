"""Keep-first deduplication that stays safe when one key holds a large share of rows.

``groupBy(keys).agg(min(struct(order..., payload...)))`` is used rather than a
``row_number`` window: the aggregate combines map-side, so a hot key reaches the
shuffle as one row per map task instead of all its rows in one sort.

The smallest struct is found by sorting, and sorting by many text columns is slow where
they start alike. A hash of the keys therefore comes first: it settles nearly every comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str], digested: bool = False
) -> DataFrame:
    """One row per distinct key tuple (NULL is a value), taking order/payload of its first row.

    With ``digested`` the first key is a digest, which sorts as well as a hash.
    """
    order = [c for c in order]
    carried = order + [c for c in payload if c not in order and c not in keys]
    best = F.min(F.struct(*[F.col(c).alias(c) for c in carried])).alias("_first")
    hashed = [] if digested else [F.xxhash64(*keys).alias("_hash")]
    return df.groupBy(*hashed, *keys).agg(best).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried])
