"""Treat messages as partial updates: a present key sets its field, even to null; an absent key leaves it unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.messages import message_version, get_valid_messages
from rosterflow.schema import DATA_FIELDS


def build_field_patches(
    messages: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return each id's latest version (``sent``) and a ``patch`` of each field's latest ``value`` (null if never set).

    Each row of ``users`` is treated as a full update with an empty version, which sorts before all other versions.
    Supports streaming DataFrames. The result is unaffected by message order or duplicates.
    """
    # Most messages are full updates. They are not reparsed for their keys, and share one aggregate and one version.
    is_partial = F.concat(*DATA_FIELDS).isNull()
    # Extract keys with the same parser as the values, so that every payload it accepts also yields its keys.
    payload_keys = F.when(
        is_partial,
        F.map_keys(
            F.from_json(F.col("msg_value").cast("string"), "map<string, string>")
        ),
    )
    metadata_cols = (
        is_partial.alias("partial"),
        payload_keys.alias("keys"),
        message_version().alias("sent"),
    )
    updates = get_valid_messages(messages).select("id", *DATA_FIELDS, *metadata_cols)
    if users is not None:
        initial_state = users.select(
            "id", *DATA_FIELDS, F.lit(False).alias("partial"), F.array().alias("sent")
        )
        updates = updates.unionByName(initial_state, allowMissingColumns=True)
    latest_full = F.max(F.when(~F.col("partial"), F.struct("sent", *DATA_FIELDS)))

    def get_latest_value(field: str) -> Column:
        full_update = F.when(
            latest_full.isNotNull(),
            F.struct(
                latest_full["sent"].alias("sent"), latest_full[field].alias("value")
            ),
        )
        partial_update = F.max(
            F.when(
                F.array_contains("keys", field),
                F.struct("sent", F.col(field).alias("value")),
            )
        )
        return F.greatest(full_update, partial_update).dropFields("sent").alias(field)

    return updates.groupBy("id").agg(
        F.max("sent").alias("sent"),
        F.struct(*map(get_latest_value, DATA_FIELDS)).alias("patch"),
    )


def apply_field_patches(patches: DataFrame, users: DataFrame) -> DataFrame:
    """Return the updated user for each patch from ``build_field_patches``. Fields of an unknown id default to null."""
    patch = F.col("patch")
    return patches.join(users, "id", "left").withColumns(
        {
            field: F.when(patch[field].isNull(), F.col(field)).otherwise(
                patch[field]["value"]
            )
            for field in DATA_FIELDS
        }
    )
