"""Stores that are updated bucket by bucket, batches written twice, and lasting ids."""

import os

from pyspark.sql import functions as F

from wordtally.streaming.tables import Batches, BucketedTable, IdRegister


def folders(table):
    return table._folders()


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_an_update_rewrites_only_touched_buckets(spark, scratch):
    initial = spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    table = BucketedTable(spark, f"{scratch}/store", ["k"], initial, buckets=16)
    before = folders(table)
    keys = spark.createDataFrame([("7",), ("new",)], "k string")
    change = lambda part: part.where("k <> '7'").unionByName(keys.where("k = 'new'").withColumn("v", F.lit(5)))
    table.update(keys, change, version=4)
    after = folders(table)
    assert 1 <= sum(before[b] != after[b] for b in after) <= 2
    assert rows(table.read()) == sorted([(str(i), 0) for i in range(200) if i != 7] + [("new", 5)])
    # The same batch again, and a reader opened later, see the same table.
    table.update(keys, lambda part: part.where("false"), version=4)
    assert folders(BucketedTable(spark, f"{scratch}/store", ["k"], initial, buckets=16)) == after


def test_a_bucket_may_become_empty_and_fill_again(spark, scratch):
    one = spark.createDataFrame([("a", 1)], "k string, v int")
    table = BucketedTable(spark, f"{scratch}/store", ["k"], one)
    table.update(one, lambda part: part.where("k <> 'a'"))
    assert table.read().collect() == []
    table.update(one, lambda part: part.unionByName(one))
    assert rows(table.read()) == [("a", 1)] and table.version() == 2


def test_a_write_that_was_cut_short_does_not_count(spark, scratch):
    kept = Batches(spark, f"{scratch}/out", "n long")
    assert kept.read().collect() == []
    kept.write(spark.range(3).withColumnRenamed("id", "n"), 0)
    whole = next(os.scandir(f"{scratch}/out/batch=0")).path
    os.makedirs(f"{scratch}/out/batch=1")
    os.symlink(whole, f"{scratch}/out/batch=1/whole")
    kept.write(spark.range(9).withColumnRenamed("id", "n"), 0)
    assert rows(kept.read()) == [(0,), (0,), (1,), (1,), (2,), (2,)]
    spark.range(5).withColumnRenamed("id", "n").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/out/batch=2/half")
    assert kept.read().count() == 6


def test_ids_last_and_have_no_gaps(spark, scratch):
    names = lambda *words: spark.createDataFrame([(w,) for w in words], "name string")
    first = dict(IdRegister(spark, f"{scratch}/ids", 100).ids(names("b", "a", "c")).collect())
    assert sorted(first.values()) == [101, 102, 103]
    second = dict(IdRegister(spark, f"{scratch}/ids", 100).ids(names("a", "x", "y")).collect())
    assert second["a"] == first["a"] and {second["x"], second["y"]} == {104, 105}
    register = IdRegister(spark, f"{scratch}/ids", 100)
    assert dict(register.ids(names("x", "c")).collect()) == {"x": second["x"], "c": first["c"]} and register.table.version() == 2
