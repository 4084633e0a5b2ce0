"""Connected components of a 3-D binary mask (6-neighbourhood), per store and t.

A component's id is the smallest linear index z*Y*X + y*X + x of its voxels,
so ids do not depend on how the volume is chunked.  No task ever holds more
than one chunk, and no group ever holds a whole component:

1. inside each tile, NumPy labels the foreground with a union-find (hooking
   onto the smaller root, then pointer jumping); every voxel gets the smallest
   linear index of its tile-local component, and a bit mask of the tile faces
   it lies on;
2. foreground voxels on a tile's upper faces are joined with the voxel just
   across the face (only face voxels are shuffled), giving edges between
   tile-local components;
3. that graph, far smaller than the voxels, is solved with alternating
   large-star / small-star rounds (Kiveris et al., "Connected Components in
   MapReduce and Beyond", SoCC 2014): O(log^2 n) rounds, each a partial
   aggregate of minima and a join, checkpointed so lineage stays short;
4. every voxel takes the final label of its tile-local component.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tessera.operators.tile_axes import tile_values
from tessera.session import materialize

_LOCAL = StructType([StructField("t", ArrayType(IntegerType())), StructField("z", ArrayType(LongType())),
                     StructField("y", ArrayType(LongType())), StructField("x", ArrayType(LongType())),
                     StructField("lid", ArrayType(LongType())), StructField("faces", ArrayType(IntegerType()))])

# Face bits: lower face of z, y, x, then upper face of z, y, x.
LOWER = {"z": 1, "y": 2, "x": 4}
UPPER = {"z": 8, "y": 16, "x": 32}


def local_roots(fg: np.ndarray) -> np.ndarray:
    """For each foreground voxel of a (z, y, x) block, in C order, the C-order
    rank (among foreground voxels) of the first voxel of its component."""
    ids = np.full(fg.shape, -1, dtype=np.int64)
    n = int(fg.sum())
    ids[fg] = np.arange(n, dtype=np.int64)
    ea, eb = [], []
    for axis in range(3):
        lo = [slice(None)] * 3
        hi = [slice(None)] * 3
        lo[axis], hi[axis] = slice(0, -1), slice(1, None)
        a, b = ids[tuple(lo)], ids[tuple(hi)]
        m = (a >= 0) & (b >= 0)
        ea.append(a[m])
        eb.append(b[m])
    ea, eb = np.concatenate(ea), np.concatenate(eb)
    parent = np.arange(n, dtype=np.int64)
    while ea.size:
        pa, pb = parent[ea], parent[eb]
        open_ = pa != pb
        ea, eb, pa, pb = ea[open_], eb[open_], pa[open_], pb[open_]
        if not ea.size:
            break
        # Hook each larger root under the smallest root it touches.
        np.minimum.at(parent, np.maximum(pa, pb), np.minimum(pa, pb))
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    return parent


@pandas_udf(_LOCAL)
def _tile_components(data: pd.Series, dims: pd.Series, origin: pd.Series, size: pd.Series, shape: pd.Series,
                     chunks: pd.Series, channel: pd.Series, cutoff: pd.Series) -> pd.DataFrame:
    out = {k: [] for k in ("t", "z", "y", "x", "lid", "faces")}
    for d, dm, o, sz, shp, chk, chn, cut in zip(data, dims, origin, size, shape, chunks, channel, cutoff):
        dm = list(dm)
        names = list(dm)

        def along(a, values, default):
            return int(values[names.index(a)]) if a in names else default
        Y, X = along("y", shp, 1), along("x", shp, 1)
        t0, c0 = along("t", o, 0), along("c", o, 0)
        org = {a: along(a, o, 0) for a in "zyx"}
        chunk = {a: along(a, chk, 1) for a in "zyx"}
        # Bring the tile to (t, c, z, y, x), absent axes of size 1.
        arr = tile_values(d, sz)
        for i, a in enumerate("tczyx"):
            if a not in dm:
                arr = np.expand_dims(arr, i)
                dm.insert(i, a)
        arr = np.transpose(arr, [dm.index(a) for a in "tczyx"])
        parts = {k: [] for k in out}
        ci = int(chn) - c0
        if 0 <= ci < arr.shape[1]:
            nz, ny, nx = arr.shape[2:]
            zz, yy, xx = np.meshgrid(np.arange(nz) + org["z"], np.arange(ny) + org["y"],
                                     np.arange(nx) + org["x"], indexing="ij")
            for ti in range(arr.shape[0]):
                with np.errstate(invalid="ignore"):
                    fg = np.nan_to_num(arr[ti, ci], nan=-np.inf) > float(cut)
                if not fg.any():
                    continue
                root = local_roots(fg)
                z, y, x = zz[fg], yy[fg], xx[fg]
                lin = z * (Y * X) + y * X + x
                faces = np.zeros(z.size, dtype=np.int32)
                for a, v in (("z", z), ("y", y), ("x", x)):
                    faces |= np.where(v % chunk[a] == 0, LOWER[a], 0).astype(np.int32)
                    faces |= np.where((v + 1) % chunk[a] == 0, UPPER[a], 0).astype(np.int32)
                parts["t"].append(np.full(z.size, t0 + ti, dtype=np.int32))
                parts["z"].append(z), parts["y"].append(y), parts["x"].append(x)
                parts["lid"].append(lin[root])
                parts["faces"].append(faces)
        for k, dt in (("t", np.int32), ("z", np.int64), ("y", np.int64), ("x", np.int64),
                      ("lid", np.int64), ("faces", np.int32)):
            out[k].append(np.concatenate(parts[k]).astype(dt) if parts[k] else np.array([], dtype=dt))
    return pd.DataFrame(out)


def foreground_voxels(tiles: DataFrame, channel: int = 1, cutoff: float = 300.0) -> DataFrame:
    """(image_id, t, z, y, x, lid, faces) for every foreground voxel of the
    channel: ``lid`` is the smallest linear index of its tile-local component."""
    loc = tiles.select("image_id", _tile_components(
        F.col("data"), F.col("dims"), F.col("origin"), F.col("size"), F.col("shape"), F.col("chunks"),
        F.lit(int(channel)), F.lit(float(cutoff))).alias("r"))
    loc = loc.select("image_id", F.explode(F.arrays_zip(*[F.col(f"r.{k}") for k in
                                                          ("t", "z", "y", "x", "lid", "faces")])).alias("v"))
    return loc.select("image_id", *[F.col(f"v.{k}").alias(k) for k in ("t", "z", "y", "x", "lid", "faces")])


def face_edges(vox: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys, a, b) with a > b: tile-local components that touch
    across a tile face."""
    edges = None
    for axis in ("z", "y", "x"):
        up = vox.where((F.col("faces").bitwiseAND(UPPER[axis])) != 0).select(
            *keys, *[(F.col(a) + (1 if a == axis else 0)).alias(a) for a in ("z", "y", "x")],
            F.col("lid").alias("p"))
        low = vox.where((F.col("faces").bitwiseAND(LOWER[axis])) != 0).select(
            *keys, "z", "y", "x", F.col("lid").alias("q"))
        e = up.join(low, [*keys, "z", "y", "x"]).where(F.col("p") != F.col("q")).select(
            *keys, F.greatest("p", "q").alias("a"), F.least("p", "q").alias("b"))
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy(*keys, "a").agg(F.min("b").alias("m"))
    # Every neighbour larger than a node hangs from the node's smallest neighbour.
    return (both.where(F.col("b") > F.col("a")).join(low, [*keys, "a"])
            .select(*keys, F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    low = edges.groupBy(*keys, "a").agg(F.min("b").alias("m"))
    # A node and its smaller neighbours all hang from the smallest of them.
    moved = edges.join(low, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
    own = low.select(*keys, "a", F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def star_roots(edges: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, a, b): every node of the graph (``a > b`` edges) that is not the
    smallest of its component, with that smallest node ``b``.

    Rounds repeat until one changes nothing; their number grows with the
    logarithm of the longest chain.
    """
    cur, size = materialize(edges.select(*keys, "a", "b").distinct()), -1
    while True:
        nxt = materialize(_small_star(_large_star(cur, keys), keys))
        # Equal sizes and no new edge: the edge set, which holds no repeats, is unchanged.
        grown, size = size, nxt.count()
        if size == grown and nxt.join(cur, [*keys, "a", "b"], "left_anti").isEmpty():
            return nxt
        cur = nxt


def connected_components(tiles: DataFrame, channel: int = 1, cutoff: float = 300.0) -> DataFrame:
    """(image_id, t, z, y, x, component) for every foreground voxel.

    ``tiles`` are decoded tiles of one level (with dims, origin, size, shape,
    chunks).  Foreground is ``value > cutoff`` (NaN is background).
    """
    keys = ["image_id", "t"]
    vox = materialize(foreground_voxels(tiles, channel, cutoff))
    roots = star_roots(face_edges(vox, keys), keys)
    out = vox.join(roots.select(*keys, F.col("a").alias("lid"), F.col("b").alias("root")),
                   [*keys, "lid"], "left")
    return out.select(*keys, "z", "y", "x", F.coalesce("root", "lid").alias("component"))
