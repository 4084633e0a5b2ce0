"""Chunk codecs used inside Spark tasks: bytes (endianness), gzip, zstd, Blosc, CRC32C.

These are small per-chunk helpers called from Arrow-batched UDFs; Spark does
the partitioning and shuffling around them.
"""

from __future__ import annotations

import zlib

import numpy as np
import zstandard

from tessera.functions import blosc

# Zarr v3 data type names and the NumPy type codes they decode to.
DTYPES = {
    "bool": "?", "int8": "i1", "uint8": "u1", "int16": "i2", "uint16": "u2",
    "int32": "i4", "uint32": "u4", "int64": "i8", "uint64": "u8",
    "float32": "f4", "float64": "f8",
}


def numpy_dtype(data_type: str, endian: str = "little") -> np.dtype | None:
    code = DTYPES.get(data_type)
    if code is None:
        return None
    return np.dtype(("<" if endian != "big" else ">") + code)


def gunzip_exact(payload: bytes) -> bytes | None:
    """Decompress one complete gzip member; None if truncated or followed by junk."""
    d = zlib.decompressobj(31)
    try:
        out = d.decompress(payload)
    except zlib.error:
        return None
    if not d.eof or d.unused_data:
        return None
    return out


def unzstd_exact(payload: bytes) -> bytes | None:
    """Decompress one complete zstd frame; None if truncated or followed by junk."""
    d = zstandard.ZstdDecompressor().decompressobj()
    try:
        out = d.decompress(payload)
    except zstandard.ZstdError:
        return None
    return out if d.eof and not d.unused_data else None


def unblosc_exact(payload: bytes) -> bytes | None:
    """Unpack one complete Blosc frame; None if it is damaged."""
    try:
        return blosc.unpack(payload)
    except blosc.BloscError:
        return None


# How the bytes of a chunk are unpacked, by the name of its compressor.
COMPRESSIONS = {"none": bytes, "gzip": gunzip_exact, "zstd": unzstd_exact, "blosc": unblosc_exact}


def decode_chunk(payload: bytes | None, compression: str, data_type: str, endian: str,
                 n_voxels: int) -> np.ndarray | None:
    """Decode a stored chunk to a flat array, or None if it is not one full chunk."""
    unpack = COMPRESSIONS.get(compression)
    if payload is None or unpack is None:
        return None
    dt = numpy_dtype(data_type, endian)
    if dt is None:
        return None
    raw = unpack(bytes(payload))
    if raw is None or len(raw) != int(n_voxels) * dt.itemsize:
        return None
    return np.frombuffer(raw, dtype=dt)


def crop(flat: np.ndarray, chunk_shape, size) -> np.ndarray:
    """Crop a full C-order chunk to its in-bounds extent and flatten it again."""
    chunk_shape = tuple(int(x) for x in chunk_shape)
    size = tuple(int(x) for x in size)
    if chunk_shape == size:
        return flat
    block = flat.reshape(chunk_shape)
    return np.ascontiguousarray(block[tuple(slice(0, s) for s in size)]).reshape(-1)


def pack(raw: bytes, compression: str, level: int = 1, size: int = 1) -> bytes:
    """Compress bytes, which hold values of ``size`` bytes, with one of ``COMPRESSIONS``."""
    if compression == "blosc":
        return blosc.pack(raw, size)
    if compression == "zstd":
        return zstandard.ZstdCompressor(level=level).compress(raw)
    if compression == "gzip":
        deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
        return deflate.compress(raw) + deflate.flush()
    if compression != "none":
        raise ValueError(f"unknown compression {compression!r}")
    return raw


def encode_chunk(values: np.ndarray, data_type: str, compression: str = "none") -> bytes:
    """Encode a full chunk (C order) as little-endian bytes, compressed as named."""
    dt = numpy_dtype(data_type, "little")
    return pack(np.ascontiguousarray(values, dtype=dt).tobytes(), compression, size=dt.itemsize)


# CRC32C (Castagnoli), reflected polynomial; the lookup table is generated from it.
_CRC32C_POLY = 0x82F63B78


def _crc_table() -> list[int]:
    table = []
    for byte in range(256):
        crc = byte
        for _ in range(8):
            crc = (crc >> 1) ^ _CRC32C_POLY if crc & 1 else crc >> 1
        table.append(crc)
    return table


_CRC_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for b in data:
        crc = _CRC_TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF
