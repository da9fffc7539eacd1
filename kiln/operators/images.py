"""Filter banks, pooling and normalisation of images held as one row each.

An image is ``height, width, channels`` and ``pixels``, its values row by row with the channels of
a pixel together, as ``sources.files.read_labelled_images`` gives them.  Every operator keeps the
other columns and works within the row, so nothing is shuffled and layers can follow each other.
``pixel_rows`` lists the values as rows for joins and reports.

An image whose pixels are NULL or not ``height * width * channels`` many gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of equally large images that are worked on together.
STACK = 1 << 20
SHAPE = ("height", "width", "channels")


def _stacks(pixels: pd.Series, *shape: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the batch and values ``[image, row, column, channel]`` of equally large images."""
    sizes = pd.concat(shape, axis=1, keys=SHAPE).reset_index(drop=True)
    whole = [p is not None and len(p) == n for p, n in zip(pixels, sizes.prod(axis=1, skipna=False))]
    for (h, w, c), part in sizes[whole].groupby(list(SHAPE)):
        step = max(1, STACK // max(1, int(h * w * c)))
        for at in range(0, len(part), step):
            places = part.index[at : at + step].to_numpy()
            yield places, np.stack([pixels.iloc[i] for i in places]).astype(float).reshape(len(places), int(h), int(w), int(c))


def _places(n: Column, size: int, stride: int, pad: int = 0) -> Column:
    """How many windows of ``size`` fit along a side."""
    return F.greatest(F.lit(0), F.floor((n - size + 2 * pad) / stride) + 1).cast("int")


def _windows(stack: np.ndarray, size: int, stride: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each cell of a window, its values in all windows of every image."""
    rows, columns = (max(0, (n - size) // stride + 1) for n in stack.shape[1:3])
    for i in range(size):
        for j in range(size):
            yield i, j, stack[:, i : i + rows * stride : stride, j : j + columns * stride : stride][:, :rows, :columns]


ACTIVATIONS: dict[str | None, Callable[[np.ndarray], np.ndarray]] = {
    None: lambda z: z,
    "relu": lambda z: np.maximum(z, 0.0),
    "sigmoid": lambda z: 1.0 / (1.0 + np.exp(-z)),
}


def conv2d(
    images: DataFrame,
    kernels: Sequence[Sequence[Sequence[float]]],
    bias: Sequence[float] | None = None,
    stride: int = 1,
    pad: int = 0,
    activation: str | None = "relu",
) -> DataFrame:
    """Cross-correlation of each image with every square kernel, summed over the channels; the
    result has one channel per kernel.

    Sides become ``(n - size + 2 pad) // stride + 1``.  Pixels outside the image and NULL ones
    count as 0.  ``activation`` is ``relu``, ``sigmoid`` or None.
    """
    bank = np.asarray(kernels, dtype=float)
    size = bank.shape[1]
    start = np.zeros(len(bank)) if bias is None else np.asarray(bias, dtype=float)
    activate = ACTIVATIONS[activation]

    @F.pandas_udf("array<double>")
    def filtered(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        out = [None] * len(pixels)
        for places, stack in _stacks(pixels, h, w, c):
            flat = np.pad(stack.sum(axis=3), ((0, 0), (pad, pad), (pad, pad)))
            z = start + sum(cell[..., None] * bank[:, i, j] for i, j, cell in _windows(flat, size, stride))
            for place, image in zip(places, activate(z)):
                out[place] = image.ravel()
        return pd.Series(out, dtype=object)

    known = F.transform("pixels", lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    return images.withColumns({
        "pixels": filtered(known, *SHAPE),
        "height": _places(F.col("height"), size, stride, pad),
        "width": _places(F.col("width"), size, stride, pad),
        "channels": F.lit(len(bank)),
    })


def pool2d(images: DataFrame, size: int, stride: int) -> DataFrame:
    """Largest value and mean of each full ``size x size`` window, ``stride`` apart, per channel, as
    ``max_pixels`` and ``mean_pixels`` in place of ``pixels``.  NULL pixels are left out."""

    @F.pandas_udf("max_pixels array<double>, mean_pixels array<double>")
    def pooled(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.DataFrame:
        most, mean = [None] * len(pixels), [None] * len(pixels)
        for places, stack in _stacks(pixels, h, w, c):
            top, total, count = -np.inf, 0.0, 0
            for _, _, cell in _windows(stack, size, stride):
                known = ~np.isnan(cell)
                top, total, count = np.fmax(top, cell), total + np.where(known, cell, 0.0), count + known
            top, total = np.where(count > 0, top, np.nan), np.where(count > 0, total, np.nan) / np.maximum(count, 1)
            for place, a, b in zip(places, top, total):
                most[place], mean[place] = a.ravel(), b.ravel()
        return pd.DataFrame({"max_pixels": pd.Series(most, dtype=object), "mean_pixels": pd.Series(mean, dtype=object)})

    both = images.withColumn("_pooled", pooled(F.col("pixels").cast("array<double>"), *SHAPE))
    known = {c: F.transform(f"_pooled.{c}", lambda x: F.nanvl(x, F.lit(None))) for c in ("max_pixels", "mean_pixels")}
    sides = {side: _places(F.col(side), size, stride) for side in ("height", "width")}
    return both.withColumns(known | sides).drop("_pooled", "pixels")


def resize_nearest(images: DataFrame, size: int) -> DataFrame:
    """Nearest-neighbour resize to ``size x size``: output (i, j) takes source
    ``(floor(i height / size), floor(j width / size))``."""
    h, w, c = (F.col(n) for n in SHAPE)

    def source(p: Column) -> Column:
        i, j = F.floor(p / (c * size)), F.pmod(F.floor(p / c), F.lit(size))
        at = (F.floor(i * h / size) * w + F.floor(j * w / size)) * c + F.pmod(p, c)
        return F.get("pixels", at.cast("int"))

    whole = (F.size("pixels") == h * w * c) & (F.size("pixels") > 0)
    resized = F.when(whole, F.transform(F.sequence(F.lit(0), c * size * size - 1), source))
    return images.withColumn("pixels", resized).withColumns({"height": F.lit(size), "width": F.lit(size)})


def scale_unit(images: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Pixels scaled to [0, 1] (``unit_pixels``) and [-1, 1] (``signed_pixels``).  With fixed
    ``lo, hi`` (0 and 255 for 8-bit images) the scale is global, else it is each image's least and
    largest value; an image of one value becomes 0."""
    low = F.array_min("pixels") if lo is None else F.lit(float(lo))
    span = (F.array_max("pixels") if hi is None else F.lit(float(hi))) - low
    unit = F.transform("pixels", lambda x: F.when(span > 0, (x - low) / span).when(x.isNotNull(), 0.0))
    return images.withColumn("unit_pixels", unit).withColumn("signed_pixels", F.transform("unit_pixels", lambda x: x * 2 - 1))


def pixel_rows(images: DataFrame, keys: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """``keys``, place ``h, w, c`` and values of every pixel; ``values`` gives each array's name as a
    column.  Places without any value are left out."""
    zipped = F.arrays_zip(*[F.col(array).alias(name) for array, name in values.items()])
    rows = images.select(*keys, "width", "channels", F.posexplode(zipped).alias("_p", "_v"))
    place = F.floor(F.col("_p") / F.col("channels"))
    return rows.select(
        *keys,
        F.floor(place / F.col("width")).cast("int").alias("h"),
        F.pmod(place, F.col("width")).cast("int").alias("w"),
        F.pmod("_p", "channels").cast("int").alias("c"),
        *[F.col("_v")[name].alias(name) for name in values.values()],
    ).na.drop("all", subset=list(values.values()))
