"""Components, and edges to unknown vertices, on small graphs worked out by hand."""

import pytest
from pyspark.sql import functions as F

from graphyard.operators import components
from graphyard.operators.components import component_labels
from graphyard.session import store
from tests.helpers import as_map


def test_components_get_their_smallest_id(spark):
    edges = [(9, 8), (8, 7), (7, 3), (5, 4), (4, 5), (6, 6), (None, 1), (2, None)] + [(i, i + 1) for i in range(20, 60)]
    labels = as_map(component_labels(spark.createDataFrame(edges, "src long, dst long")), value="component")
    assert labels == {9: 3, 8: 3, 7: 3, 3: 3, 5: 4, 4: 4, 6: 6} | {i: 20 for i in range(20, 61)}
    assert component_labels(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_a_hub_is_split_over_tasks(spark):
    split = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in split}
    for key, value in split.items():
        spark.conf.set(key, value)
    try:
        star = store(spark.range(1, 60_000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b")).repartition(8))
        hung = components._hung(star, store(star.groupBy("a").agg(F.min("a").alias("least"))))
        hung.collect()
        assert "skew=true" in hung._jdf.queryExecution().executedPlan().toString()
        labels = components.component_labels(star.toDF("src", "dst"))
        assert labels.filter("component != 0").isEmpty() and labels.count() == 60_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
