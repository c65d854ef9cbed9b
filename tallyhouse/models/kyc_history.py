"""KYC history: the validity interval of each verification level a user has held."""

from pyspark.sql import DataFrame

from tallyhouse.operators.timeline import Timelines, following, row_number

# Sentinel ``snapshot_valid_to`` that marks a snapshot row as voided.
VOIDED_TIMESTAMP = "TIMESTAMP '1900-01-01 00:00:00Z'"
# Sentinel ``valid_to`` for a version that is still current.
END_OF_TIME = "TIMESTAMP '9999-12-31 00:00:00Z'"


def kyc_history(snapshots: DataFrame) -> DataFrame:
    """Number each user's snapshot versions and end each validity interval at the start of the next.

    Intervals are based only on ``updated_at``, so they have no gaps or overlaps, and a deleted
    user's last version stays current. When versions share an ``updated_at``, all but the most
    recently loaded get an empty interval.
    """
    order = ["updated_at", "loaded_at", "kyc_level"]
    versions = snapshots.where(
        f"(snapshot_valid_to <= {VOIDED_TIMESTAMP}) IS NOT TRUE"
    ).selectExpr("user_id", *order)
    numbered = Timelines.of(versions, ["user_id"], order).measure(
        number=row_number(), next_edit=following("updated_at")
    )
    valid_to_expr = f"coalesce(next_edit, {END_OF_TIME})"
    return numbered.rows().selectExpr(
        "user_id",
        "kyc_level",
        "updated_at AS valid_from",
        f"{valid_to_expr} AS valid_to",
        f"{valid_to_expr} = {END_OF_TIME} AS is_current",
        "int(number) AS kyc_version",
    )
