"""Test that packing keys into binary is lossless for any string."""

from pyspark.sql import functions as F

from tests.comparing import create_df, collect_tuples
from tillstar.operators.packing import packed, unpacked

# Synthetic keys: two UUIDs, plus strings that resemble a UUID or share its 16-byte packed length.
UUIDS = ["00000000-0000-0000-0000-000000000000", "919446ee-104d-506e-9eac-20ca0f91afae"]
NON_CANONICAL_IDS = [
    "",
    "\0" * 16,
    "sixteen letters!",
    "grün",
    UUIDS[1].upper(),
    UUIDS[1].replace("-", ""),
    UUIDS[1] + "\n",
]


def test_keys_round_trip_and_only_uuids_pack_to_16_bytes(spark):
    keys_df = create_df(
        spark, [(key,) for key in [*UUIDS, *NON_CANONICAL_IDS, None]], "key string"
    )
    rows = collect_tuples(
        keys_df.withColumn("bytes", packed("key")).select(
            "key", F.hex("bytes"), unpacked("bytes")
        )
    )
    assert all(key == unpacked_key for key, _, unpacked_key in rows)
    assert len({packed_hex for _, packed_hex, _ in rows}) == len(rows)
    assert (
        sorted(key for key, packed_hex, _ in rows if len(packed_hex or "") == 32)
        == UUIDS
    )
