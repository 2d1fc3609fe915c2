"""Column expressions that serialize a message to its JSON topic payload or hash its content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattally.schemas import MESSAGE_COLUMNS, JSON_FIELD_NAMES


def encode_payload(fields: Sequence[Column]) -> Column:
    """Serialize a message's seven string fields to JSON, replacing nulls with empty strings."""
    json_fields = [
        F.coalesce(field, F.lit("")).alias(name)
        for field, name in zip(fields, JSON_FIELD_NAMES.values(), strict=True)
    ]
    return F.to_json(F.struct(*json_fields))


def message_digest() -> Column:
    """Return the SHA-256 of the seven message columns. Nulls and empty strings hash differently.

    Duplicates are matched on this 32-byte digest, so message text is never shuffled or stored in
    streaming state.
    """
    content = F.struct(F.unix_micros("sent_at").alias("sent_at"), *MESSAGE_COLUMNS[1:])
    return F.unhex(F.sha2(F.to_json(content), 256))
