"""Objects, their measures and their match with instance labels, against whole volumes in NumPy."""

from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tessera.plans import objects, statistics
from tessera.sources.image import image_voxels, open_store


def flood(mask):
    """The sets of linked voxels of a volume, by their smallest linear index."""
    left, found = {tuple(map(int, v)) for v in np.argwhere(mask)}, {}
    while left:
        members, front = [], [left.pop()]
        while front:
            z, y, x = front.pop()
            members.append((z, y, x))
            for near in ((z - 1, y, x), (z + 1, y, x), (z, y - 1, x), (z, y + 1, x), (z, y, x - 1), (z, y, x + 1)):
                if near in left:
                    left.remove(near)
                    front.append(near)
        places = np.array(members).T
        found[int(np.ravel_multi_index(places, mask.shape).min())] = tuple(places)
    return found


def volumes(voxels, keys):
    """Dense (z, y, x) arrays by key."""
    parts = voxels.select(*keys, "z", "y", "x", F.col("value").cast("double")).toPandas()
    out = {}
    for key, part in parts.groupby(keys):
        block = np.zeros([int(part[a].max()) + 1 for a in "zyx"])
        block[part["z"], part["y"], part["x"]] = part["value"]
        out[key] = block
    return out


@pytest.fixture(scope="module")
def small_dir():
    return data_dir("odd")


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """Image volumes by (store, t, channel), cutoffs by (store, t), and voxels of every object by (store, t)."""
    images = volumes(image_voxels(open_store(spark, small_dir), 0), ["image_id", "t", "c"])
    cuts = {(r.image_id, r.t): r.threshold
            for r in statistics.otsu_threshold(spark, small_dir).where("c = 1").collect()}
    found = {(i, t): {k: v for k, v in flood(images[i, t, 1] > cut).items() if len(v[0]) >= objects.MIN_VOXELS}
             for (i, t), cut in cuts.items() if cut is not None and (i, t, 1) in images}
    return images, cuts, found


def test_measures_equal_those_of_whole_volumes(spark, small_dir, expected):
    images, _, found = expected
    rows = {(r.image_id, r.t, r.object, r.c): r for r in objects.measure_objects(spark, small_dir).collect()}
    wanted = {(i, t, o, c): images[i, t, c][places] for (i, t), all_ in found.items() for o, places in all_.items()
              for c in range(20) if (i, t, c) in images}
    assert wanted and rows.keys() == wanted.keys()
    for key, values in wanted.items():
        row, finite = rows[key], values[np.isfinite(values)]
        assert row.voxels == len(values)
        assert row.min_value == (finite.min() if len(finite) else None)
        assert row.max_value == (finite.max() if len(finite) else None)
        assert row.mean_value == (pytest.approx(finite.mean()) if len(finite) else None)


def test_wells_are_judged_by_the_medians_of_their_plate(spark, small_dir, expected):
    images, cuts, _ = expected
    plates, share = defaultdict(list), {}
    for i in {i for i, _, c in images if c == 1}:
        masks = [images[i, t, 1] > (np.nan if cut is None else cut) for (j, t), cut in cuts.items() if j == i]
        share[i] = sum(m.sum() for m in masks) / sum(m.size for m in masks)
        plates[i.split("/")[0]].append(share[i])
    rows = objects.plate_outlier_report(spark, small_dir).collect()
    assert {r.image_id for r in rows} == share.keys()
    for r in rows:
        middle = np.median(plates[r.plate])
        spread = np.median(np.abs(np.array(plates[r.plate]) - middle))
        assert (r.share, r.plate_median, r.plate_spread) == pytest.approx((share[r.image_id], middle, spread))
        assert r.score == (pytest.approx((share[r.image_id] - middle) / spread) if spread else None)
