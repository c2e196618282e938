"""MinHash LSH banding: choose the band parameters and find rows with colliding band hashes."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chesslake.llm.tables import broadcast_if_small, materialize_to_storage

# Ensures a similarity equal to the threshold matches regardless of floating-point rounding.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH layout of ``bands`` times ``rows`` MinHash values. Sets collide if any band matches."""

    bands: int
    rows: int

    @property
    def hashes(self) -> int:
        """The signature length."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            p_match = threshold**rows
            bands = (
                math.log1p(-recall) / math.log1p(-max(p_match, 1e-12))
                if p_match < 1
                else 1
            )
            if math.ceil(bands) * rows <= max_hashes:
                return cls(math.ceil(bands), rows)
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}")


def find_colliding_buckets(signatures_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the key columns, ``band``, ``bucket`` and ``size`` for each colliding band hash.

    ``signatures_df`` must have a ``buckets`` array whose hashes are distinct across bands. Bucket
    members are counted rather than collected, so very large buckets are safe.
    """
    exploded_df = signatures_df.select(
        *key_columns, F.posexplode("buckets").alias("band", "bucket")
    )
    collisions_df = materialize_to_storage(
        exploded_df.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize_to_storage(
        exploded_df.join(broadcast_if_small(collisions_df), "bucket")
    )


def with_anchors(members_df: DataFrame) -> DataFrame:
    """Add an ``anchor`` column holding the minimum ``node`` of each ``bucket``."""
    anchors_df = materialize_to_storage(
        members_df.groupBy("bucket").agg(F.min("node").alias("anchor"))
    )
    return members_df.join(broadcast_if_small(anchors_df), "bucket")
