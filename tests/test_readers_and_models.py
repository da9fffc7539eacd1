"""File readers, model scoring in workers, and fitted trajectories on small made-up tables."""

from __future__ import annotations

import json
import math
import os

import numpy as np
from pyspark.sql import functions as F
from kiln.operators import joins


def test_matrix_product(spark):
    a, b = np.array([[1, 2, 0], [0, 3, 4]]), np.array([[1, 0], [2, 1], [0, 5]])
    table = lambda m: spark.createDataFrame([(i, j, int(v)) for (i, j), v in np.ndenumerate(m) if v], "i int, j int, v long")
    got = {(r.i, r.j): r.v for r in joins.matmul(table(a), table(b)).collect()}
    assert got == {(i, j): v for (i, j), v in np.ndenumerate(a @ b) if v}
