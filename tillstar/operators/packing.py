"""Pack UUID keys into 16 bytes to reduce shuffle size.

Shuffle compression relies on repetition, which 36-character UUID strings lack, so keys account for most of a sales
row's shuffled size. Packing is lossless: non-UUID strings are stored in full after a marker prefix, and packed UUIDs
sort in the same order as their strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions._columns import column_function

KEY_COLUMNS = ("item_id", "order_id", "customer_id", "store_id", "product_id")

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_TEXT_MARKER = bytes(_UUID_BYTES + 1)


@column_function
def packed(key: Column) -> Column:
    """Encode a string key as binary. Distinct keys remain distinct, and nulls are preserved."""
    non_uuid = F.concat(F.lit(_TEXT_MARKER), key.cast("binary"))
    return F.when(key.rlike(_UUID), F.unhex(F.replace(key, F.lit("-")))).otherwise(
        non_uuid
    )


@column_function
def unpacked(key: Column) -> Column:
    """Decode a `packed` key to its original string."""
    uuid = F.lower(F.hex(key)).cast("binary")
    for hyphen_offset in (20, 16, 12, 8):
        uuid = F.overlay(uuid, F.lit(b"-"), hyphen_offset + 1, 0)
    non_uuid = F.substr(key, F.lit(len(_TEXT_MARKER) + 1))
    return (
        F.when(F.octet_length(key) == _UUID_BYTES, uuid)
        .otherwise(non_uuid)
        .cast("string")
    )


def text_keys(df: DataFrame) -> list[str]:
    """Return the names of the string-typed `KEY_COLUMNS` in `df`."""
    return [
        name for name, dtype in df.dtypes if name in KEY_COLUMNS and dtype == "string"
    ]


def pack_keys(df: DataFrame) -> DataFrame:
    """Pack every column returned by `text_keys`."""
    return df.withColumns({name: packed(name) for name in text_keys(df)})


def unpack_keys(df: DataFrame, columns: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Decode the given packed columns to strings, ignoring any that are missing from `df`."""
    packed_columns = set(columns)
    return df.withColumns(
        {name: unpacked(name) for name in df.columns if name in packed_columns}
    )
