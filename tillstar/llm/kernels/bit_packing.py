"""Bit packing for unsigned integers of 1 to 32 bits, stored contiguously with the least significant bit first.

A group of eight values always fills a whole number of bytes, so values at the same index in each group share a bit
offset. Each of these eight *lanes* is processed as one strided NumPy operation.
"""

import numpy as np

from tillstar.llm.kernels.ragged import byte_windows

LANES = 8


def min_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to represent every ID below `vocab_size`."""
    return max((vocab_size - 1).bit_length(), 1)


def packed_size(count: int, bits: int) -> int:
    return -(-count * bits // 8)


def pack(values: np.ndarray, bits: int) -> bytes:
    if len(values) and not 0 <= values.min() <= values.max() < 1 << bits:
        raise ValueError(
            f"IDs from {values.min()} to {values.max()} do not fit into {bits} bits"
        )
    packed = np.zeros((-(-len(values) // LANES), bits), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = values[lane::LANES].astype("<u8") << np.uint64(shift)
        for byte in range(packed_size(1, shift + bits)):
            packed[: len(shifted), first_byte + byte] |= shifted.view(np.uint8)[byte::8]
    return packed.tobytes()[: packed_size(len(values), bits)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` values."""
    if len(packed) < packed_size(count, bits):
        raise ValueError(f"{len(packed)} bytes do not hold {count} IDs of {bits} bits")
    uint64_windows = byte_windows(np.frombuffer(packed, np.uint8), "<u8")
    values = np.empty(count, "<u4")
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        lane_values = values[lane::LANES]
        lane_values[:] = uint64_windows[first_byte::bits][
            : len(lane_values)
        ] >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return values
