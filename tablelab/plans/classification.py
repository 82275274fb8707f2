"""Classes of labelled feature vectors, learned from their features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.plans.feature_stats import FEATURE_DIMS
from tablelab.sources import tables
from tablelab.sources.sinks import write_and_reload


def class_probabilities(train: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` with predicted, the likeliest label, and p_label, the probability given to the own one.

    Both have label (double) and features (equally long arrays of finite doubles). The labels of ``train`` are never null,
    and few enough to list. Logistic regression gives each of them a probability. A label that ``train`` lacks
    has p_label 0, a null label null. If ``train`` is empty, nothing is predicted.
    """
    if train.isEmpty():
        return points.withColumns({"predicted": F.lit(None).cast("double"), "p_label": F.when(F.col("label").isNotNull(), F.lit(0.0))})
    indexer = StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(train)
    vector = array_to_vector("features")
    model = LogisticRegression(featuresCol="vector", labelCol="class", regParam=1e-4).fit(
        indexer.transform(train.withColumn("vector", vector)).select("vector", "class"))
    labels = F.array(*(F.lit(float(x)) for x in indexer.labels))
    scored = model.transform(points.withColumn("vector", vector)).withColumn("p", vector_to_array("probability"))
    place = F.array_position(labels, F.col("label")).cast("int")
    own = F.when(place > 0, F.get("p", place - 1)).when(place == 0, F.lit(0.0))
    return scored.select(*points.columns, F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted"), own.alias("p_label"))


def classify_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels for the points that lack one, and for a fifth held out to show how far to trust them.

    Points whose id ends in 8 or 9 are held out: nothing is learned from their labels. Points
    without six finite features take no part, and rows with the same id count once.
    """
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = tables.feature_points(spark, base_dir).where((F.size("features") == FEATURE_DIMS) & finite)
    points = write_and_reload(spark, usable.select("point_id", "label", "features").dropDuplicates(["point_id"]), "usable_points")
    held_out = F.pmod("point_id", F.lit(10)) >= 8
    found = class_probabilities(points.where(F.col("label").isNotNull() & ~held_out), points.where(F.col("label").isNull() | held_out))
    return found.select("point_id", "label", "predicted", "p_label")
