"""Image operators against plain loops, on images of several sizes in one table."""

from __future__ import annotations

import random

import pytest

from kiln.operators import images

KERNELS = [[[0, 1, 0], [1, -4, 1], [0, 1, 0]], [[1, 2, 0], [0, -1, 0], [0, 0, 3]]]


@pytest.fixture(scope="module")
def made():
    """Images ``id: (height, width, channels, values)``; two of them can't be read."""
    rng = random.Random(5)
    shapes = [(5, 7, 1), (4, 4, 3), (5, 7, 1), (1, 1, 1), (2, 9, 2)]
    whole = {i: (h, w, c, [float(rng.randint(-9, 9)) for _ in range(h * w * c)]) for i, (h, w, c) in enumerate(shapes)}
    whole[1][3][4] = None
    return whole | {90: (3, 3, 1, [1.0, 2.0]), 91: (3, 3, 1, None)}


@pytest.fixture(scope="module")
def table(spark, made):
    return spark.createDataFrame(
        [(i, *image, "kept") for i, image in made.items()], "id int, height int, width int, channels int, pixels array<double>, note string"
    )


def value(image, h, w, c):
    height, width, channels, values = image
    return values[(h * width + w) * channels + c] if 0 <= h < height and 0 <= w < width else None


def readable(made):
    return {i: image for i, image in made.items() if i < 90}


@pytest.mark.parametrize("stride,pad", [(1, 0), (1, 1), (2, 1), (3, 2)])
def test_conv_matches_loops(table, made, stride, pad):
    found = images.conv2d(table, KERNELS, bias=[0.5, -1.0], stride=stride, pad=pad)
    got = {(r.id, r.h, r.w, r.c): r.v for r in images.pixel_rows(found, ["id"], {"pixels": "v"}).collect()}
    want = {}
    for i, image in readable(made).items():
        height, width, channels, _ = image
        for h in range((height - 3 + 2 * pad) // stride + 1):
            for w in range((width - 3 + 2 * pad) // stride + 1):
                for f, kernel in enumerate(KERNELS):
                    total = [0.5, -1.0][f]
                    for a in range(3):
                        for b in range(3):
                            for c in range(channels):
                                total += kernel[a][b] * (value(image, h * stride + a - pad, w * stride + b - pad, c) or 0.0)
                    want[i, h, w, f] = max(0.0, total)
    assert got == pytest.approx(want)


@pytest.mark.parametrize("size,stride", [(2, 2), (3, 1), (1, 2), (2, 3)])
def test_pool_matches_loops(table, made, size, stride):
    found = images.pool2d(table, size, stride)
    got = {(r.id, r.h, r.w, r.c): (r.most, r.mean) for r in images.pixel_rows(found, ["id"], {"max_pixels": "most", "mean_pixels": "mean"}).collect()}
    want = {}
    for i, image in readable(made).items():
        height, width, channels, _ = image
        for h in range((height - size) // stride + 1):
            for w in range((width - size) // stride + 1):
                for c in range(channels):
                    window = [value(image, h * stride + a, w * stride + b, c) for a in range(size) for b in range(size)]
                    known = [v for v in window if v is not None]
                    if known:
                        want[i, h, w, c] = (max(known), pytest.approx(sum(known) / len(known)))
    assert got == want


def test_resize_and_scale_match_loops(table, made):
    found = images.scale_unit(images.resize_nearest(table, 3))
    got = {(r.id, r.h, r.w, r.c): (r.a, r.b) for r in images.pixel_rows(found, ["id"], {"unit_pixels": "a", "signed_pixels": "b"}).collect()}
    want = {}
    for i, image in readable(made).items():
        height, width, channels, _ = image
        taken = {(h, w, c): value(image, h * height // 3, w * width // 3, c) for h in range(3) for w in range(3) for c in range(channels)}
        known = [v for v in taken.values() if v is not None]
        for place, v in taken.items():
            if v is not None:
                unit = (v - min(known)) / (max(known) - min(known)) if max(known) > min(known) else 0.0
                want[(i, *place)] = (pytest.approx(unit), pytest.approx(2 * unit - 1))
    assert got == want


def test_layers_follow_without_a_shuffle(table):
    layers = images.pool2d(images.conv2d(images.conv2d(table, KERNELS, pad=1), KERNELS, pad=1), 2, 2)
    plan = layers._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "note" in layers.columns
    assert layers.count() == 7
