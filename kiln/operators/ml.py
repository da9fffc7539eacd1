"""Model training and evaluation on tables.

Iterative fitters keep only model-sized state on the driver: each epoch is one
pass over rows packed into matrices, in which every task returns its partial
gradients, and these are summed.  Trees, forests, perceptrons and k-means
use MLlib directly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
LOGIT_CLIP = 500.0
PROB_CLIP = 1e-15


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """First 8 hex digits of MD5(``seed:key``) as an unsigned 32-bit integer.

    Depends only on the key, so splits and samples repeat across runs and
    partitionings.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_label(key: Column, test_share: float = 0.25, seed: int = SEED) -> Column:
    return F.when(seeded_hash(key, seed) < F.lit(int(test_share * 2**32)), F.lit("test")).otherwise(F.lit("train"))


def balanced_sample(df: DataFrame, key: str, label: str, n: int | None, classes: Sequence[int], seed: int = SEED) -> DataFrame:
    """``n // len(classes)`` rows per class with the smallest seeded hash (ties to the key).
    Without ``n``, each class has as many rows as the rarest one.

    The per-class limit is applied per partition before the shuffle, so a large
    class never travels whole to one task.
    """
    data = df.filter(F.col(label).isin(*classes)).withColumn("_h", seeded_hash(F.col(key), seed))
    if n is None:
        sizes = dict(data.groupBy(label).count().collect())
        n = min(sizes.get(c, 0) for c in classes) * len(classes)
    per = n // len(classes)
    w = Window.partitionBy(label).orderBy("_h", key)
    return data.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per).drop("_r", "_h")


def complete_vectors(df: DataFrame, vec: str, width: int) -> DataFrame:
    """Rows whose vector is present, of the given length and free of NULLs."""
    v = F.col(vec)
    return df.filter(v.isNotNull() & (F.size(v) == width) & F.forall(v, lambda x: x.isNotNull()))


def as_double_array(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def sigmoid_clipped(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -LOGIT_CLIP, LOGIT_CLIP)))


def training_blocks(data: DataFrame, vec: str, target: str, picked: Column) -> DataFrame:
    """Rows packed into matrices ``x``, ``y`` and ``picked``, one block per Arrow batch, so that epochs
    don't convert rows again.  ``picked`` lists a row's epochs with a place in the mini-batch; a
    block holds them as a line of bits per epoch."""

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                epochs = max((max(p, default=0) for p in pdf["picked"]), default=0)
                bits = np.zeros((epochs, len(pdf)), dtype=bool)
                for row, chosen in enumerate(pdf["picked"]):
                    bits[np.asarray(chosen, dtype=int) - 1, row] = True
                x, y = np.stack(pdf["x"].to_numpy()).astype(float), pdf["y"].to_numpy(dtype=float)
                yield pd.DataFrame({"x": [x.tobytes()], "y": [y.tobytes()], "picked": [np.packbits(bits, axis=1).tobytes()]})

    rows = data.select(F.col(vec).alias("x"), F.col(target).alias("y"), picked.alias("picked"))
    return rows.mapInPandas(pack, "x binary, y binary, picked binary")


def _in_batch(picked: bytes, epoch: int, n: int) -> np.ndarray:
    """Which of a block's ``n`` rows are in the mini-batch of an epoch."""
    line = -(-n // 8)
    bits = np.frombuffer(picked, dtype=np.uint8)[(epoch - 1) * line : epoch * line]
    return np.unpackbits(bits, count=n).astype(bool) if len(bits) else np.zeros(n, dtype=bool)


def batch_gradients(blocks: DataFrame, weights: np.ndarray, bias: np.ndarray, sampled: Sequence[bool], epoch: int):
    """Mean loss and mean gradient of the log loss for each of ``k`` models in one pass over
    ``training_blocks``.  Models marked ``sampled`` see only the epoch's mini-batch.

    Returns arrays ``loss[k]``, ``gw[k, d]``, ``gb[k]`` and ``n[k]``.  A task hands on one set of
    sums, whatever its number of rows.
    """
    k, d = weights.shape
    sampled = np.asarray(sampled, dtype=bool)

    def run(batches):
        total = np.zeros((k, d + 3))
        for pdf in batches:
            for x, y, picked in zip(pdf["x"], pdf["y"], pdf["picked"]):
                y = np.frombuffer(y)[:, None]
                x = np.frombuffer(x).reshape(len(y), d)
                seen = np.ones((len(y), k))
                if sampled.any():
                    seen[:, sampled] = _in_batch(picked, epoch, len(y))[:, None]
                p = sigmoid_clipped(x @ weights.T + bias)
                q = np.clip(p, PROB_CLIP, 1 - PROB_CLIP)
                err = (p - y) * seen
                total[:, 0] += seen.sum(axis=0)
                total[:, 1] -= ((y * np.log(q) + (1 - y) * np.log(1 - q)) * seen).sum(axis=0)
                total[:, 2] += err.sum(axis=0)
                total[:, 3:] += err.T @ x
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = np.zeros(k * (d + 3))
    for at, value in blocks.mapInPandas(run, "at long, value double").groupBy("at").sum("value").collect():
        sums[at] = value
    sums = sums.reshape(k, d + 3)
    n = sums[:, 0]
    means = sums / np.where(n > 0, n, 1)[:, None]
    return means[:, 1], means[:, 3:], means[:, 2], n


def train_logistic(
    data: DataFrame,
    vec: str,
    target: str,
    width: int,
    configs: Sequence[tuple[str, float]],
    epochs: int = 100,
    batch_share: float | None = None,
    seed: int = SEED,
    key: str | None = None,
) -> list[dict]:
    """Train logistic regression for several ``(optimizer, learning rate)`` configurations
    at once, all sharing one scan per epoch.  Optimizers: ``gd`` (full batch), ``sgd``
    (the epoch's seeded mini-batch of ``batch_share`` of the rows, chosen by an MD5 of
    seed, key and epoch) and ``adam`` (full batch, 0.9 / 0.999 / 1e-8, bias-corrected).
    Weights start at 0; the loss is recorded before each update.

    Returns one record per configuration and epoch: ``optimizer, lr, epoch, loss,
    weights, bias``.
    """
    k = len(configs)
    sampled = [opt == "sgd" for opt, _ in configs]
    if any(sampled) and (batch_share is None or key is None):
        raise ValueError("sgd needs batch_share and a key column")
    w = np.zeros((k, width))
    b = np.zeros(k)
    m_w = np.zeros((k, width))
    v_w = np.zeros((k, width))
    m_b = np.zeros(k)
    v_b = np.zeros(k)
    picked = F.array().cast("array<int>")
    if any(sampled):
        chosen = lambda t: seeded_hash(F.concat_ws(":", F.col(key).cast("string"), t.cast("string")), seed) < int(batch_share * 2**32)
        picked = F.filter(F.sequence(F.lit(1), F.lit(epochs)), chosen)
    blocks = training_blocks(data, vec, target, picked).persist()
    out: list[dict] = []
    for t in range(1, epochs + 1):
        loss, gw, gb, n = batch_gradients(blocks, w, b, sampled, t)
        for i, (opt, lr) in enumerate(configs):
            out.append(
                {"optimizer": opt, "lr": lr, "epoch": t, "loss": float(loss[i]), "weights": w[i].tolist(), "bias": float(b[i])}
            )
            if n[i] == 0:
                continue
            if opt == "adam":
                m_w[i] = 0.9 * m_w[i] + 0.1 * gw[i]
                v_w[i] = 0.999 * v_w[i] + 0.001 * gw[i] ** 2
                m_b[i] = 0.9 * m_b[i] + 0.1 * gb[i]
                v_b[i] = 0.999 * v_b[i] + 0.001 * gb[i] ** 2
                c1 = 1 - 0.9**t
                c2 = 1 - 0.999**t
                w[i] -= lr * (m_w[i] / c1) / (np.sqrt(v_w[i] / c2) + 1e-8)
                b[i] -= lr * (m_b[i] / c1) / (np.sqrt(v_b[i] / c2) + 1e-8)
            else:
                w[i] -= lr * gw[i]
                b[i] -= lr * gb[i]
    blocks.unpersist()
    return out


def linear_scores(vec: Column, weights: Sequence[float], bias: float) -> Column:
    """``w . x + b`` of an array column against fixed weights."""
    wl = F.array(*[F.lit(float(x)) for x in weights])
    prods = F.zip_with(vec, wl, lambda a, c: a.cast("double") * c)
    return F.aggregate(prods, F.lit(0.0), lambda acc, p: acc + p) + F.lit(float(bias))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def mutual_information(df: DataFrame, vec: str, label: str, width: int, bins: int = 10) -> DataFrame:
    """Binned mutual information between each vector position and the label.

    Equal-width bins between a position's minimum and maximum (the maximum in the
    last bin; a constant position has one bin); empirical probabilities.
    """
    long = df.select(F.posexplode(as_double_array(F.col(vec))).alias("position", "x"), label).filter(F.col("x").isNotNull())
    bounds = long.groupBy("position").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    span = F.col("hi") - F.col("lo")
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / span * bins), F.lit(bins - 1)))
    binned = long.join(F.broadcast(bounds), "position").withColumn("bin", b.cast("int"))
    joint = binned.groupBy("position", "bin", label).agg(F.count(F.lit(1)).alias("nxy"))
    w_pos = Window.partitionBy("position")
    joint = (
        joint.withColumn("n", F.sum("nxy").over(w_pos))
        .withColumn("nx", F.sum("nxy").over(Window.partitionBy("position", "bin")))
        .withColumn("ny", F.sum("nxy").over(Window.partitionBy("position", label)))
    )
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    return joint.groupBy("position").agg(F.sum(term).alias("mi"))


def vector_features(df: DataFrame, vec: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(as_double_array(F.col(vec))))


def fit_tree(train: DataFrame, label: str, max_depth: int = 5, min_leaf: int = 1, seed: int = SEED):
    return DecisionTreeClassifier(
        labelCol=label, featuresCol="features", maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed
    ).fit(train)


def fit_forest(train: DataFrame, label: str, trees: int = 100, weight: str | None = None, seed: int = SEED):
    kw = {"weightCol": weight} if weight else {}
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, seed=seed, **kw).fit(train)


def fit_perceptron(train: DataFrame, label: str, width: int, hidden: Sequence[int], classes: int, seed: int = SEED):
    layers = [width, *hidden, classes]
    return MultilayerPerceptronClassifier(labelCol=label, featuresCol="features", layers=layers, seed=seed, maxIter=200).fit(train)


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Class weight ``n / (classes * n_class)`` from training counts: ``label, class_weight``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, (F.col("_n") / (F.col("_k") * F.col("_c"))).alias("class_weight")
    )


def kmeans(df: DataFrame, k: int, iters: int = 100, seed: int = SEED):
    """Lloyd's algorithm from ``k`` random rows for a fixed number of rounds (MLlib)."""
    return KMeans(k=k, maxIter=iters, initMode="random", seed=seed, tol=0.0, featuresCol="features").fit(df)


def centre_arrays(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def prediction_array(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))
