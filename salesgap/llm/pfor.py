"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block's minimum::

    minimum     4 bytes, little-endian
    width       1 byte: bit width of the delta at the chosen percentile
    exceptions  1 byte: number of deltas that exceed this width
    extra       1 byte: additional bytes needed by the largest exception
    low bits    one 16-byte bit plane for each of the ``width`` lowest bits of the deltas
    positions   1 byte per exception
    high bits   ``extra`` runs of 1 byte per exception, least significant byte first

Blocks vary in length, so their offsets are returned as an index. Any run of blocks can be decoded independently.
"""

from __future__ import annotations

import math

import numpy as np

from salesgap.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK = 128
_PLANE_BYTES = BLOCK // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("extra", "u1")]
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_byte_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + size]``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each exception's block index and the offset of its position byte."""
    counts = headers["exceptions"].astype(np.int64)
    exception_starts = (
        starts
        + HEADER_DTYPE.itemsize
        + _PLANE_BYTES * headers["width"].astype(np.int64)
    )
    return np.repeat(np.arange(len(headers)), counts), concat_ranges(
        exception_starts, counts
    )


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. The last block is padded with the last value."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )
    blocks = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK * percentile / 100) - 1] - sorted_blocks[:, 0]
    )
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    exception_indices = np.flatnonzero(high_bits > 0)
    counts = np.bincount(exception_indices // BLOCK, minlength=len(blocks))
    extra_bytes = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    headers = np.rec.fromarrays(
        [sorted_blocks[:, 0], widths, counts, extra_bytes], HEADER_DTYPE
    )

    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize + _PLANE_BYTES * widths + counts * (1 + extra_bytes)
    )
    starts = offsets[:-1]
    data = np.empty(offsets[-1], np.uint8)
    if not len(blocks):
        return data, offsets
    _sliding_byte_view(data, HEADER_DTYPE.itemsize)[starts] = np.frombuffer(
        headers.tobytes(), np.uint8
    ).reshape(len(blocks), -1)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            octets = (deltas >> bit).astype(np.uint8)
        planes = np.packbits(octets & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
        _sliding_byte_view(data, _PLANE_BYTES)[
            starts[widths > bit] + HEADER_DTYPE.itemsize + _PLANE_BYTES * bit
        ] = planes[widths > bit]
    block_indices, exception_offsets = _locate_exceptions(headers, starts)
    data[exception_offsets] = exception_indices % BLOCK
    for byte in range(extra_bytes.max()):
        has_byte = extra_bytes[block_indices] > byte
        data[(exception_offsets + counts[block_indices] * (1 + byte))[has_byte]] = (
            high_bits.ravel()[exception_indices[has_byte]] >> 8 * byte
        )
    return data, offsets


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts`` into a flat array."""
    values = np.zeros((len(starts), BLOCK), "<u4")
    if not len(starts):
        return values.ravel()
    headers = _sliding_byte_view(data, HEADER_DTYPE.itemsize)[starts].view(
        HEADER_DTYPE
    )[:, 0]
    max_width = int(headers["width"].max())
    for shift in range(0, max_width, 8):
        octets = np.zeros(values.size, np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            has_plane = headers["width"] > bit
            planes = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
            planes[has_plane] = _sliding_byte_view(data, _PLANE_BYTES)[
                starts[has_plane] + HEADER_DTYPE.itemsize + _PLANE_BYTES * bit
            ]
            octets |= np.unpackbits(planes) * np.uint8(1 << bit % 8)
        values |= octets.reshape(values.shape).astype(np.uint32) << shift
    block_indices, exception_offsets = _locate_exceptions(headers, starts)
    widths, counts, extra_bytes = (
        headers[name][block_indices].astype(np.uint32)
        for name in ("width", "exceptions", "extra")
    )
    for byte in range(extra_bytes.max(initial=0)):
        has_byte = extra_bytes > byte
        high_bits = data[(exception_offsets + counts * (1 + byte))[has_byte]].astype(
            np.uint32
        )
        values[
            block_indices[has_byte], data[exception_offsets[has_byte]]
        ] |= high_bits << (widths[has_byte] + 8 * byte)
    return (values + headers["minimum"][:, None]).ravel()
