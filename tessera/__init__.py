"""tessera: segment chunked, multi-resolution image stores with Spark.

The library reads a collection of Zarr v3 / OME-Zarr image stores held as
tables (group documents, array documents and chunk objects), turns them into
DataFrames of decoded tiles and voxels, and builds the thresholding job on top:
histograms, Otsu cutoffs, binary masks, label pyramids, label writers and
audits.  Every operator is a DataFrame transformation grouped by image, so one
run covers one huge volume or a whole collection.
"""

__all__ = ["session"]
