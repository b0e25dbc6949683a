"""Deterministic UUID keys for source IDs: `as_uuid(key_digits(bare_id(strip(cell))))`.

Each step references its input several times, so `operators.cleanse.with_keys` runs each in a separate projection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function

# The UUID namespace of all hashed keys. Changing it changes every key in the warehouse.
KEY_NAMESPACE = "550e8400-e29b-41d4-a716-446655440000"

_UUID_DIGITS = 32


@column_function
def bare_id(source_id: Column) -> Column:
    """Remove the trailing ".0" that spreadsheets append to numeric IDs."""
    return F.when(
        source_id.endswith(".0"), F.left(source_id, F.length(source_id) - 2)
    ).otherwise(source_id)


@column_function
def key_digits(source_id: Column) -> Column:
    """Return the ID's 32 hex digits if it is a UUID, otherwise the 40 hex digits of its namespaced SHA-1 hash.

    The digits are returned as ASCII bytes, which unlike strings can be sliced at any offset without a character scan.
    """
    unprefixed = F.replace(F.replace(source_id, F.lit("urn:")), F.lit("uuid:"))
    digits = F.replace(F.btrim(unprefixed, F.lit("{}")), F.lit("-"))
    is_uuid = (F.octet_length(source_id) >= _UUID_DIGITS) & digits.rlike(
        r"\A[0-9a-fA-F]{32}\z"
    )
    namespace = F.unhex(F.lit(KEY_NAMESPACE.replace("-", "")))
    digest = F.sha1(F.concat(namespace, source_id.cast("binary")))
    return F.when(is_uuid, F.lower(digits)).otherwise(digest).cast("binary")


@column_function
def as_uuid(digits: Column) -> Column:
    """Format key digits as an 8-4-4-4-12 UUID. For hashes, set the UUIDv5 version and variant bits (RFC 9562)."""
    is_hash = F.octet_length(digits) > _UUID_DIGITS
    version = digits.substr(13, 1)
    variant = digits.substr(17, 1)
    rfc_variant = F.substring(
        F.lit(b"89ab" * 4),
        F.instr(F.lit("0123456789abcdef"), variant.cast("string")),
        1,
    )
    groups = [
        F.concat(digits.substr(1, 8), F.lit(b"-")),
        F.concat(digits.substr(9, 4), F.lit(b"-")),
        F.concat(
            F.when(is_hash, F.lit(b"5")).otherwise(version),
            digits.substr(14, 3),
            F.lit(b"-"),
        ),
        F.concat(
            F.when(is_hash, rfc_variant).otherwise(variant),
            digits.substr(18, 3),
            F.lit(b"-"),
        ),
        digits.substr(21, 12),
    ]
    return F.concat(*groups).cast("string")
