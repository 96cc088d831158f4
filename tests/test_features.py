"""Organization features on small built events."""

from pyspark.sql import functions as F

from trialscope.operators import features


def test_count_matrix_takes_any_number_of_activities(spark):
    ev = spark.range(20_500).select(
        F.when(F.col("id") < 3, "o1").otherwise("o2").alias("organization_id"),
        F.concat(F.lit("a"), F.greatest("id", F.lit(1))).alias("activity_name"),
    )
    got = features.activity_count_matrix(ev)
    assert got.count() == got.distinct().count() == 2 * 20_499
    used = {tuple(r) for r in got.where("organization_id = 'o1' and did = 1").collect()}
    assert used == {("o1", "a1", 2, 1), ("o1", "a2", 1, 1)}
    assert got.agg(F.sum("event_count")).first()[0] == 20_500
