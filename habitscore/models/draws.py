"""Random sampling for tree training, using the same samplers and seeds as Spark ML.

A given seed therefore produces the same model in Spark ML and ``histograms``. PySpark's RDD samplers use different
random number generators, so these functions call the Java API.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def threshold_sample(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the rows used to compute bin edges."""
    if share >= 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = rows._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


def is_sampled(share: float, seed: int) -> Column:
    """Return a boolean column marking the rows subsampled for the boosted tree with this seed."""
    return F.rand(seed + 1) < share


def bootstrap(rows: DataFrame, trees: int, share: float, seed: int) -> DataFrame:
    """Sample with replacement into one ``slots`` array per partition. Each draw is ``trees * row_index + tree_id``."""
    spark = rows.sparkSession
    jvm_spark = rows.sparkSession._jvm.org.apache.spark
    first_slots = rows.select(
        (F.monotonically_increasing_id() % 2**33 * trees).alias("first")
    )
    slots = first_slots.select(
        F.lit(0), F.explode(F.sequence("first", F.col("first") + (trees - 1)))
    )
    encoder = jvm_spark.sql.Encoders.tuple(
        jvm_spark.sql.Encoders.INT(), jvm_spark.sql.Encoders.LONG()
    )
    pair_rdd = jvm_spark.api.java.JavaPairRDD.fromJavaRDD(
        getattr(slots._jdf, "as")(encoder).javaRDD()
    )
    session = spark._jsparkSession
    sampled_slots = pair_rdd.sampleByKey(True, {0: share}, seed + 1).values()
    slot_arrays = (
        session.createDataset(sampled_slots.rdd(), jvm_spark.sql.Encoders.scalaLong())
        .rdd()
        .glom()
    )
    return DataFrame(
        session.createDataset(slot_arrays, session.implicits().newLongArrayEncoder()),
        spark,
    ).toDF("slots")


def feature_subsets(
    spark: SparkSession, features: int, count: int, seed: int
) -> Iterator[list[int]]:
    """Yield the indices of ``count`` candidate split features for each successive node."""
    jvm = spark._jvm
    rng = jvm.java.util.Random(seed)
    feature_indices = jvm.PythonUtils.toSeq(list(range(features)))
    reservoir_sample = (
        jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    )
    int_class_tag = jvm.scala.reflect.ClassTag.Int()
    array_to_string = jvm.java.util.Arrays.toString
    while count >= features:
        yield list(range(features))
    while True:
        subset = reservoir_sample(
            feature_indices.iterator(), count, rng.nextLong(), int_class_tag
        )._1()
        yield [int(idx) for idx in array_to_string(subset)[1:-1].split(",")]


def tree_sampling_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return the order in which trees are assigned feature subsets at levels below the root."""
    keys = (
        spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(sorted(trees), 0))
        .keysIterator()
        .mkString(" ")
    )
    return [int(tree_id) for tree_id in reversed(keys.split())]
