"""Fixed-size sampling and hold-out marks, checked against a brute-force draw."""

from pyspark.sql import functions as F

from meterlake.operators.sampling import holdout_marks, sample_n, uniform_key


def table(spark, n):
    return spark.range(n).select(F.col("id").alias("trip_id"), (F.col("id") % 7).cast("double").alias("x"))


def test_exact_size_and_brute_force(spark):
    df = table(spark, 5000)
    got = sorted(r["trip_id"] for r in sample_n(df, 300, seed=7).collect())
    keys = df.select("trip_id", uniform_key(["trip_id", "x"], 7, "sample").alias("u")).toPandas()
    want = sorted(keys.sort_values(["u", "trip_id"]).head(300)["trip_id"].tolist())
    assert got == want


def test_small_input_returned_whole(spark):
    assert sample_n(table(spark, 50), 100).count() == 50


def test_reproducible_and_seed_dependent(spark):
    df = table(spark, 3000).repartition(5)
    a = {r[0] for r in sample_n(df, 200, seed=1).collect()}
    b = {r[0] for r in sample_n(df.repartition(3), 200, seed=1).collect()}
    c = {r[0] for r in sample_n(df, 200, seed=2).collect()}
    assert a == b
    assert len(a & c) < 60


def test_holdout_share_and_independence(spark):
    df = table(spark, 20000)
    marks = df.select(holdout_marks(df, ["trip_id", "x"], 0.2, 42).alias("t"))
    share = marks.agg(F.avg(F.col("t").cast("double"))).collect()[0][0]
    assert 0.18 < share < 0.22
    sample_keys = df.select(uniform_key(["trip_id", "x"], 42, "sample").alias("u"), holdout_marks(df, ["trip_id", "x"]).alias("t"))
    low = sample_keys.filter(F.col("u") < 0.2).agg(F.avg(F.col("t").cast("double"))).collect()[0][0]
    assert 0.15 < low < 0.25


def test_rows_are_read_once_to_count_and_once_to_draw(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = table(spark, 5000).mapInArrow(counted, "trip_id long, x double").withColumn("_copy", F.lit(1))
    assert sample_n(df, 300, seed=7, copy="_copy").count() == 300
    assert read.value == 2 * 5000
