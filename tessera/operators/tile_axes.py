"""Decoded tiles as NumPy arrays with the same five axes, whatever axes their store has."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np

from tessera.functions.codecs import crop, decode_chunk

AXES = "tczyx"


def newest_values(uploads: Iterable[bytes], compression: str, data_type: str, endian: str, chunks: list[int], size: list[int],
                  fill: float | None) -> tuple[int, np.ndarray]:
    """Index of the first upload that decodes to a full chunk (-1 if none) and the tile's values, in C order;
    a tile without one holds the fill value just once."""
    for k, payload in enumerate(uploads):
        flat = decode_chunk(payload, compression, data_type, endian, math.prod(chunks))
        if flat is not None:
            return k, crop(flat, chunks, size).astype(np.float64)
    return -1, np.full(min(1, math.prod(size)), 0.0 if fill is None else fill)


def stored_values(data, size) -> np.ndarray | None:
    """Values of a packed tile (see ``chunks.tiles``), in C order; None if none of its uploads is good."""
    packed = data[0]
    k, values = newest_values(packed["uploads"], packed["compression"], packed["data_type"], packed["endian"],
                              [int(n) for n in packed["chunks"]], [int(n) for n in size], packed["fill_value"])
    return values if k >= 0 else None


def tile_values(data, size) -> np.ndarray:
    """A tile's values in its shape; a tile that isn't stored brings its fill value just once.

    Packed tiles (see ``chunks.tiles``) are decoded here, one at a time.
    """
    shape = [int(n) for n in size]
    if len(data) == 1 and isinstance(data[0], dict):
        packed = data[0]
        _, data = newest_values(packed["uploads"], packed["compression"], packed["data_type"], packed["endian"],
                                [int(n) for n in packed["chunks"]], shape, packed["fill_value"])
    values = np.asarray(data, dtype=np.float64)
    return np.broadcast_to(values, shape) if shape and values.size == 1 else values.reshape(shape)


def five_axes(tile) -> tuple[np.ndarray, dict[str, int]]:
    """A tile's values along t, c, z, y and x, and where it starts on each; missing axes have one entry."""
    dims = list(tile.dims)
    values = tile_values(tile.data, tile.size)
    values = values.transpose([dims.index(a) for a in AXES if a in dims])
    values = np.expand_dims(values, [i for i, a in enumerate(AXES) if a not in dims])
    return values, {a: int(tile.origin[dims.index(a)]) if a in dims else 0 for a in AXES}


def along_grid(block: np.ndarray, origin: list[int], extent: list[int]) -> Iterator[tuple]:
    """(chunk index, place in the chunk, part) of a block that lies across a chunk grid."""
    ends = [o + n for o, n in zip(origin, block.shape, strict=True)]
    for idx in itertools.product(*(range(o // c, -(-e // c)) for o, e, c in zip(origin, ends, extent, strict=True))):
        low = [max(o, i * c) for o, i, c in zip(origin, idx, extent, strict=True)]
        high = [min(e, i * c + c) for e, i, c in zip(ends, idx, extent, strict=True)]
        yield (list(idx), [a - i * c for a, i, c in zip(low, idx, extent, strict=True)],
               block[tuple(slice(a - o, b - o) for a, b, o in zip(low, high, origin, strict=True))])
