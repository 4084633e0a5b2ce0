"""Blosc frames (format version 2): blocks that are shuffled by byte or bit and compressed on their own.

Frame: version, codec version, flags, type size; sizes of the data, of a block and of the
frame; the place of each block.  A block is one stream, or one per byte of the type; each
stream has its size before it and is stored plain if it is as long as its data.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard

HEADER = struct.Struct("<BBBBiii")
BYTE_SHUFFLED, PLAIN, BIT_SHUFFLED, WHOLE_BLOCKS = 1, 2, 4, 16  # flags; bits 5 to 7 name the codec
CODECS = {1: "lz4", 2: "snappy", 3: "zlib", 4: "zstd"}
CODEC_VERSION = 1


class BloscError(ValueError):
    """A frame that is damaged or packed in an unknown way."""


def _inflate(codec: str, data: bytes, size: int) -> bytes:
    try:
        if codec == "zstd":
            return zstandard.ZstdDecompressor().decompress(data, max_output_size=size)
        if codec == "zlib":
            return zlib.decompress(data)
        return pa.Codec("lz4_raw" if codec == "lz4" else codec).decompress(data, size, asbytes=True)
    except (zstandard.ZstdError, zlib.error, OSError, pa.ArrowException) as error:
        raise BloscError(f"broken {codec} stream") from error


def shuffle(data: bytes, size: int, flags: int, back: bool = False) -> bytes:
    """Bring together equal bytes, or bits, of all values of ``size`` bytes, or part them again.

    Bits are moved only if the number of values is a multiple of 8.  Bytes after the last whole value stay.
    """
    count = len(data) // size
    values, rest = np.frombuffer(data, np.uint8, count * size), data[count * size:]
    if flags & BIT_SHUFFLED:
        if count % 8:
            return data
        bits = np.unpackbits(values.reshape(size * 8, -1) if back else values.reshape(count, size), axis=1, bitorder="little")
        return np.packbits(bits.T, axis=1, bitorder="little").tobytes() + rest
    if flags & BYTE_SHUFFLED and size > 1:
        return np.ascontiguousarray(values.reshape((size, count) if back else (count, size)).T).tobytes() + rest
    return data


def unpack(frame: bytes) -> bytes:
    """The data of one whole frame."""
    if len(frame) < HEADER.size:
        raise BloscError("frame without a header")
    version, _, flags, size, n_bytes, block, length = HEADER.unpack_from(frame)
    if version != 2 or length != len(frame) or n_bytes < 0 or size < 1 or (n_bytes and block < 1):
        raise BloscError("frame is cut off or of another format")
    if flags & PLAIN:
        if length != HEADER.size + n_bytes:
            raise BloscError("plain frame of a wrong length")
        return frame[HEADER.size:]
    codec = CODECS.get(flags >> 5)
    if codec is None:
        raise BloscError("unknown codec")
    count = -(-n_bytes // block) if n_bytes else 0
    if HEADER.size + 4 * count > length:
        raise BloscError("frame is too short for its blocks")
    out = []
    for i, at in enumerate(struct.unpack_from(f"<{count}i", frame, HEADER.size)):
        wanted = min(block, n_bytes - i * block)
        streams = size if not flags & WHOLE_BLOCKS and wanted == block else 1
        parts = []
        for _ in range(streams):
            if not HEADER.size <= at <= length - 4:
                raise BloscError("block lies outside the frame")
            packed = int.from_bytes(frame[at:at + 4], "little", signed=True)
            data, at = frame[at + 4:at + 4 + packed], at + 4 + packed
            if packed < 0 or at > length:
                raise BloscError("stream lies outside the frame")
            parts.append(data if packed == wanted // streams else _inflate(codec, data, wanted // streams))
        whole = b"".join(parts)
        if len(whole) != wanted:
            raise BloscError("block of a wrong length")
        out.append(shuffle(whole, size, flags, back=True))
    return b"".join(out)


def pack(data: bytes, size: int, block: int = 1 << 18, split: bool = False, level: int = 5) -> bytes:
    """One frame of zstd streams, shuffled by byte for values of several bytes and by bit for single bytes.

    Data that doesn't get smaller is stored plain.
    """
    block = max(size, min(block, len(data)) // size * size)
    flags = (BYTE_SHUFFLED if size > 1 else BIT_SHUFFLED) | (0 if split else WHOLE_BLOCKS) | 4 << 5
    packer = zstandard.ZstdCompressor(level=level, write_checksum=False)
    count = -(-len(data) // block)
    at, places, streams = HEADER.size + 4 * count, [], []
    for start in range(0, len(data), block):
        part = shuffle(data[start:start + block], size, flags)
        own = len(part) // size if split and len(part) == block else len(part)
        places.append(at)
        for i in range(0, len(part), own):
            plain = part[i:i + own]
            packed = packer.compress(plain)
            packed = packed if len(packed) < own else plain
            streams += [len(packed).to_bytes(4, "little"), packed]
            at += 4 + len(packed)
    if at >= HEADER.size + len(data):
        return HEADER.pack(2, CODEC_VERSION, flags | PLAIN, size, len(data), block, HEADER.size + len(data)) + data
    return HEADER.pack(2, CODEC_VERSION, flags, size, len(data), block, at) + struct.pack(f"<{count}i", *places) + b"".join(streams)
