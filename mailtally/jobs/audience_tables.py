"""Profile and membership tables, co-bucketed by ``profile_id`` so they join without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.schemas import INPUT_SCHEMAS
from mailtally.storage.catalog import BucketedTable

PROFILES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8


def compute_bucket_count(profile_count: int) -> int:
    """Return a power-of-two bucket count, so it changes only as the audience size doubles."""
    return max(1 << (profile_count // PROFILES_PER_BUCKET).bit_length(), MIN_BUCKETS)


class AudienceTables:
    """The ``profiles`` and ``members`` tables in one directory. Joins run one task per bucket."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        buckets: int = MIN_BUCKETS,
        read_only: bool = False,
    ) -> None:
        self.profiles, self.members = (
            BucketedTable(
                spark,
                f"{base_dir}/{name}",
                INPUT_SCHEMAS[name],
                "profile_id",
                buckets,
                read_only,
            )
            for name in ("profile_snapshot", "segment_members")
        )

    def replace(self, profiles_df: DataFrame, members_df: DataFrame) -> None:
        """Overwrite both tables, deduplicating memberships before they are shuffled."""
        self.profiles.replace(profiles_df)
        self.members.replace(members_df.distinct())

    def apply_changes(self, profiles_df: DataFrame, members_df: DataFrame) -> None:
        """Upsert profiles and replace all their memberships. Only the changes are shuffled.

        A profile with no membership rows is removed from every segment. The operation is
        idempotent, so it is safe to retry after a failure between the two table updates.
        """
        changed_ids_df = profiles_df.select("profile_id")
        self.profiles.replace_keys(changed_ids_df, profiles_df)
        affected_ids_df = changed_ids_df.union(
            members_df.select("profile_id")
        ).distinct()
        self.members.replace_keys(affected_ids_df, members_df.distinct())
