"""Blosc frames against a slow reference, and stores packed with them.  All values are made up for the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tessera.functions import blosc


def slow_shuffle(data: bytes, size: int, bits: bool) -> bytes:
    """Byte by byte, or bit by bit, as the frame format describes it."""
    n = len(data) // size
    if not bits:
        return bytes(data[i * size + b] for b in range(size) for i in range(n)) + data[n * size:]
    out = bytearray(n * size)
    for value in range(n):
        for bit in range(size * 8):
            if data[value * size + bit // 8] >> bit % 8 & 1:
                place = bit * n + value
                out[place // 8] |= 1 << place % 8
    return bytes(out) + data[n * size:]


@pytest.mark.parametrize("size", [1, 2, 4])
@pytest.mark.parametrize("bits", [False, True])
def test_shuffles_match_the_description(size, bits):
    data = np.random.default_rng(1).integers(0, 256, 64 * size + size - 1).astype(np.uint8).tobytes()
    flags = blosc.BIT_SHUFFLED if bits else blosc.BYTE_SHUFFLED
    assert blosc.shuffle(data, size, flags) == slow_shuffle(data, size, bits)
    assert blosc.shuffle(blosc.shuffle(data, size, flags), size, flags, back=True) == data


@pytest.mark.parametrize("codec,compress", [(1, lambda d: pa.compress(d, "lz4_raw", asbytes=True)), (2, lambda d: pa.compress(d, "snappy", asbytes=True)),
                                            (3, zlib.compress), (4, zstandard.compress)])
def test_a_frame_put_together_by_hand(codec, compress):
    """Two split blocks of 16-bit values and a shorter last one, which is never split."""
    data = np.arange(2500, dtype="<u2").tobytes()
    flags, parts = blosc.BYTE_SHUFFLED | codec << 5, []
    for start in range(0, 5000, 2000):
        whole = slow_shuffle(data[start:start + 2000], 2, False)
        streams = [whole[:1000], whole[1000:]] if len(whole) == 2000 else [whole]
        packed = [min(compress(s), s, key=len) for s in streams]
        parts.append(b"".join(struct.pack("<i", len(p)) + p for p in packed))
    places = np.cumsum([16 + 12, *map(len, parts)])
    frame = struct.pack("<BBBBiii", 2, 1, flags, 2, 5000, 2000, places[-1]) + struct.pack("<3i", *places[:3]) + b"".join(parts)
    assert blosc.unpack(frame) == data


@pytest.mark.parametrize("size", [1, 2, 4, 8])
@pytest.mark.parametrize("split", [False, True])
def test_frames_round_trip(size, split):
    draw = np.random.default_rng(2)
    for data in (b"", b"\0" * size, bytes(1000 * size), draw.integers(0, 50, 999 * size).astype(np.uint8).tobytes(), draw.bytes(800 * size)):
        for block in (64 * size, 1 << 18):
            frame = blosc.pack(data, size, block, split)
            assert blosc.unpack(frame) == data
            assert len(frame) <= len(data) + blosc.HEADER.size


def test_damaged_frames_are_refused():
    frame = blosc.pack(np.arange(4000, dtype="<u2").tobytes(), 2, 1024)
    broken = [b"", frame[:10], frame[:-1], frame + b"x", b"\3" + frame[1:], frame[:2] + bytes([frame[2] | 7 << 5]) + frame[3:],
              frame[:16] + b"\xff" * 4 + frame[20:], frame[:60] + b"\0" * 30 + frame[90:]]
    for bad in broken:
        with pytest.raises(blosc.BloscError):
            blosc.unpack(bad)
