"""Models over ``embeddings`` (and ``labels``): splits, samples, fitters, scoring, products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import joins, metrics
from kiln.operators import ml as M

WIDTH = 64
# Given linear model of the scoring query: w_j = (j - 31.5) / 320, bias -0.05.
GIVEN_WEIGHTS = [(j - 31.5) / 320 for j in range(WIDTH)]
GIVEN_BIAS = -0.05
# Given two-feature model of the decision grid: 2 u - 3 v + 0.1 > 0.
GRID_MODEL = (2.0, -3.0, 0.1)
OPTIMIZERS = ("gd", "sgd", "adam")
RATES = (0.001, 0.01, 0.1, 0.5, 1.0)


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "embeddings")


def with_split(spark: SparkSession, base: str) -> DataFrame:
    return embeddings(spark, base).withColumn("split", M.split_label(F.col("vec_id")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return with_split(spark, base).select("vec_id", "split")


def balanced_label_sample(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    labels = session.table(spark, base, "labels").filter(F.col("quality").isNotNull())
    return M.balanced_sample(labels, "doc_id", "quality", n, [0, 1]).select("doc_id", "quality")


def mutual_info_selection(spark: SparkSession, base: str, k: int = 16) -> DataFrame:
    train = with_split(spark, base).filter((F.col("split") == "train") & F.col("label").isNotNull())
    mi = M.mutual_information(train, "embedding", "label", WIDTH)
    w = Window.orderBy(F.desc("mi"), F.asc("position"))
    return mi.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("position").cast("int").alias("position"), "mi", "rank"
    )


def training_rows(spark: SparkSession, base: str, split: str = "train") -> DataFrame:
    """Complete 64-value rows of one split with the binary target ``label >= 5``."""
    df = M.complete_vectors(with_split(spark, base), "embedding", WIDTH).filter(
        (F.col("split") == split) & F.col("label").isNotNull()
    )
    return df.select(
        "vec_id",
        M.as_double_array(F.col("embedding")).alias("x"),
        (F.col("label") >= 5).cast("double").alias("y"),
        "label",
    )


def _history(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["optimizer"], r["lr"], r["epoch"], r["loss"], r["weights"], r["bias"]) for r in records],
        "optimizer string, lr double, epoch int, loss double, weights array<double>, bias double",
    )


def logistic_gd(spark: SparkSession, base: str, lr: float = 0.1, epochs: int = 100) -> DataFrame:
    recs = M.train_logistic(training_rows(spark, base), "x", "y", WIDTH, [("gd", lr)], epochs)
    return _history(spark, recs).select("epoch", "loss", "weights", "bias")


def logistic_sgd(spark: SparkSession, base: str, lr: float = 0.1, epochs: int = 100, batch_share: float = 0.1) -> DataFrame:
    recs = M.train_logistic(
        training_rows(spark, base), "x", "y", WIDTH, [("sgd", lr)], epochs, batch_share=batch_share, key="vec_id"
    )
    return _history(spark, recs).select("epoch", "loss", "weights", "bias")


def logistic_adam(spark: SparkSession, base: str, lr: float = 0.01, epochs: int = 100) -> DataFrame:
    recs = M.train_logistic(training_rows(spark, base), "x", "y", WIDTH, [("adam", lr)], epochs)
    return _history(spark, recs).select("epoch", "loss", "weights", "bias")


def learning_curves(spark: SparkSession, base: str, epochs: int = 100) -> DataFrame:
    """Loss per epoch for three optimisers and five rates (all full batch except sgd,
    which samples a tenth per epoch), all fifteen trained in one scan per epoch;
    test accuracy of each final model."""
    train = training_rows(spark, base)
    configs = [(o, r) for o in OPTIMIZERS for r in RATES]
    recs = M.train_logistic(train, "x", "y", WIDTH, configs, epochs, batch_share=0.1, key="vec_id")
    hist = _history(spark, recs)
    final = {(r["optimizer"], r["lr"]): r for r in recs if r["epoch"] == epochs}
    models = spark.createDataFrame(
        [(o, lr, r["weights"], r["bias"]) for (o, lr), r in final.items()],
        "optimizer string, lr double, w array<double>, b double",
    )
    test = training_rows(spark, base, "test")
    z = F.aggregate(F.zip_with("x", "w", lambda a, c: a * c), F.lit(0.0), lambda acc, p: acc + p) + F.col("b")
    acc = (
        test.crossJoin(F.broadcast(models))
        .withColumn("pred", (M.sigmoid(z) > 0.5).cast("double"))
        .groupBy("optimizer", "lr")
        .agg(F.avg((F.col("pred") == F.col("y")).cast("double")).alias("test_accuracy"))
    )
    return hist.join(acc, ["optimizer", "lr"], "left").select("optimizer", "lr", "epoch", "loss", "test_accuracy")


def predict_linear(spark: SparkSession, base: str) -> DataFrame:
    df = embeddings(spark, base)
    prob = M.sigmoid(M.linear_scores(F.col("embedding"), GIVEN_WEIGHTS, GIVEN_BIAS))
    return df.select("vec_id", prob.alias("prob")).withColumn("pred", (F.col("prob") > 0.5).cast("int"))


def _labelled(spark: SparkSession, base: str, split: str) -> DataFrame:
    rows = training_rows(spark, base, split)
    return M.vector_features(rows, "x").withColumn("label", F.col("label").cast("double"))


def fit_tree(spark: SparkSession, base: str) -> DataFrame:
    model = M.fit_tree(_labelled(spark, base, "train"), "label", max_depth=5, min_leaf=1)
    pred = model.transform(_labelled(spark, base, "test"))
    return pred.select("vec_id", F.col("prediction").cast("int").alias("prediction"))


def fit_forest(spark: SparkSession, base: str, trees: int = 100) -> DataFrame:
    train = _labelled(spark, base, "train")
    weights = M.balanced_weights(train, "label")
    weighted = train.join(F.broadcast(weights), "label")
    test = _labelled(spark, base, "test")
    plain = M.fit_forest(train, "label", trees).transform(test).select(
        "vec_id", F.lit("plain").alias("variant"), "prediction", F.lit(1.0).alias("class_weight")
    )
    balanced = (
        M.fit_forest(weighted, "label", trees, weight="class_weight")
        .transform(test)
        .join(F.broadcast(weights.withColumnRenamed("label", "prediction")), "prediction", "left")
        .select("vec_id", F.lit("balanced").alias("variant"), "prediction", "class_weight")
    )
    return plain.unionByName(balanced).select(
        "vec_id", "variant", F.col("prediction").cast("int").alias("prediction"), "class_weight"
    )


def fit_classifier_head(spark: SparkSession, base: str) -> DataFrame:
    train = _labelled(spark, base, "train")
    classes = int(train.agg(F.max("label")).first()[0]) + 1
    model = M.fit_perceptron(train, "label", WIDTH, [32], classes)
    return model.transform(_labelled(spark, base, "test")).select(
        "vec_id", F.col("prediction").cast("int").alias("prediction")
    )


def kmeans_clusters(spark: SparkSession, base: str, k: int = 10, iters: int = 100) -> DataFrame:
    df = M.complete_vectors(embeddings(spark, base), "embedding", WIDTH)
    feats = M.vector_features(df, "embedding").persist()
    model = M.kmeans(feats, k, iters)
    centres = spark.createDataFrame(
        [(i, c) for i, c in enumerate(M.centre_arrays(model))], "cluster int, centre array<double>"
    )
    out = model.transform(feats).select("vec_id", F.col("prediction").cast("int").alias("cluster"))
    return out.join(F.broadcast(centres), "cluster").select("vec_id", "cluster", "centre")


def model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Tree and forest on the split, scored on test rows, as ``model, metric, label, at, value``.

    accuracy and macro precision, recall and F1 stand alone.  Each label against the rest has
    its auc, its precision and recall at every score (``at``), and the threshold tuned for a
    recall above 95 per cent.
    """
    train = _labelled(spark, base, "train").persist()
    test = _labelled(spark, base, "test")
    models = {"tree": M.fit_tree(train, "label"), "forest": M.fit_forest(train, "label", 100)}
    parts = [
        model.transform(test).select(F.lit(name).alias("model"), "label", "prediction", M.prediction_array().alias("scores"))
        for name, model in models.items()
    ]
    scored = session.cut_lineage(parts[0].unionByName(parts[1]), "scored")
    rest = scored.select("model", F.col("label").alias("actual"), "prediction", F.posexplode("scores").alias("label", "score")).select(
        "model", "label", "score", (F.col("actual") == F.col("label")).cast("int").alias("y"), (F.col("prediction") == F.col("label")).cast("int").alias("pred")
    )
    each = ["model", "label"]
    # Labels that neither occur in the test rows nor are predicted have no say in the means.
    seen = rest.groupBy(*each).agg(F.max(F.greatest("y", "pred")).alias("seen")).filter("seen = 1").drop("seen")
    per_label = metrics.classification_metrics(rest, "y", "pred", each).join(seen, each)
    single = scored.groupBy("model").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")).join(
        per_label.groupBy("model").agg(*[F.avg(m).alias(f"macro_{m}") for m in ("precision", "recall", "f1")]), "model"
    )

    def long(df: DataFrame, names: list[str], label: str = "label", at: str = "double(null)") -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])
        return df.select("model", F.expr(label).cast("int").alias("label"), F.expr(at).alias("at"), F.inline(pairs)).select("model", "metric", "label", "at", "value")

    return (
        long(single, ["accuracy", "macro_precision", "macro_recall", "macro_f1"], "int(null)")
        .unionByName(long(metrics.roc_auc(rest, "y", "score", each), ["auc"]))
        .unionByName(long(metrics.pr_curve(rest, "y", "score", each), ["precision", "recall"], at="threshold"))
        .unionByName(long(metrics.threshold_for_recall(rest, "y", "score", each), ["threshold"]))
    )


def decision_grid(spark: SparkSession, base: str, step: float = 0.05, border: float = 0.5) -> DataFrame:
    """Predictions of the given two-feature model over a mesh padding the data's box."""
    df = embeddings(spark, base).select(
        F.col("embedding")[0].cast("double").alias("u"), F.col("embedding")[1].cast("double").alias("v")
    )
    box = df.agg(F.min("u").alias("u0"), F.max("u").alias("u1"), F.min("v").alias("v0"), F.max("v").alias("v1"))

    def axis(lo: str, hi: str, idx: str, name: str) -> DataFrame:
        n = F.ceil((F.col(hi) - F.col(lo) + 2 * border) / step).cast("int") + 1
        pts = box.select(F.col(lo), F.col(hi), F.explode(F.sequence(F.lit(0), n)).alias(idx))
        val = (F.col(lo) - border) + F.lit(step) * F.col(idx)
        return pts.select(F.col(idx).cast("int").alias(idx), val.alias(name), (val < F.col(hi) + border).alias("_in")).filter("_in").drop("_in")

    a, b, c = GRID_MODEL
    mesh = axis("u0", "u1", "i", "u").crossJoin(axis("v0", "v1", "j", "v"))
    return mesh.select("i", "j", "u", "v", ((a * F.col("u") + b * F.col("v") + c) > 0).cast("int").alias("pred"))


def embedding_gram_matrix(spark: SparkSession, base: str) -> DataFrame:
    return joins.gram_matrix(embeddings(spark, base), "embedding", WIDTH)


def embedding_self_dot(spark: SparkSession, base: str) -> DataFrame:
    return embeddings(spark, base).select("vec_id", joins.array_dot_self(F.col("embedding")).alias("dot"))


def eval_polynomials(spark: SparkSession, base: str, x: float = 1.5) -> DataFrame:
    return embeddings(spark, base).select("vec_id", joins.array_polynomial(F.col("embedding"), x).alias("value"))


TRAIN_TEST_SPLIT_SQL = """
SELECT vec_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(vec_id AS VARCHAR)), 1, 8))::UBIGINT < 1073741824
                    THEN 'test' ELSE 'train' END AS split
FROM embeddings
"""

EMBEDDING_SELF_DOT_SQL = """
SELECT vec_id, CASE WHEN embedding IS NULL THEN NULL
  ELSE coalesce(list_sum(list_transform(embedding, lambda x: coalesce(CAST(x AS DOUBLE) * CAST(x AS DOUBLE), 0.0))), 0.0) END AS dot
FROM embeddings
"""

EMBEDDING_GRAM_MATRIX_SQL = """
WITH e AS (SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) AS i,
                  coalesce(CAST(unnest(embedding) AS DOUBLE), 0.0) AS v FROM embeddings)
SELECT CAST(ii.r AS INTEGER) AS i, CAST(jj.r AS INTEGER) AS j, coalesce(sum(a.v * b.v), 0.0) AS v
FROM range(64) ii(r) CROSS JOIN range(64) jj(r)
LEFT JOIN (e a JOIN e b USING (vec_id)) ON a.i = ii.r AND b.i = jj.r
GROUP BY 1, 2
"""

PREDICT_LINEAR_SQL = """
WITH s AS (SELECT vec_id, list_sum(list_transform(list_zip(embedding, range(64)),
             lambda p: CAST(p[1] AS DOUBLE) * ((p[2] - 31.5) / 320))) - 0.05 AS z FROM embeddings)
SELECT vec_id, 1 / (1 + exp(-z)) AS prob, CAST(1 / (1 + exp(-z)) > 0.5 AS INTEGER) AS pred FROM s
"""
