"""What the text operators share: stored steps, fixed-size key filters and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import ship_package, work_path
from chatlens.sources.tables import table_path, written

FILTER_BITS = 25
# Edges that one task turns into stars at a time.
EDGES_PER_TASK = 2_000_000


def read_columns(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, table)).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later jobs read the files, so a lost executor costs them nothing and an
    expensive step runs once.
    """
    return written(df.sparkSession, df, work_path(df.sparkSession, name))


class KeyFilter:
    """Which 64-bit keys may be in a set: ``2 ** FILTER_BITS`` bits, however large the set is.

    Tasks use it to drop rows before a shuffle whose join would drop them
    anyway.  A key of the set always passes; others pass now and then, and the
    join that follows removes them.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys.astype(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)]
                >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame, column: str):
    """Broadcast ``KeyFilter`` of a long column (the low bits of a key choose its place)."""
    place = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # bitmaps count from 1
    # Tasks make the bitmaps, so the driver gets 4 KB for each 32,768 places, whatever the number of keys.
    parts = (keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
             .where("bucket is not null").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    bits = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
    for bucket, part in zip(parts["bucket"].to_pylist(), parts["bits"]):
        bits[bucket - 1] = np.frombuffer(part.as_buffer(), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(KeyFilter(bits.ravel()))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one task as stars: every node points to the smallest node it is tied to."""
    table = pa.Table.from_batches(batches, pa.schema([("u", pa.int64()), ("v", pa.int64())]))
    ends = np.stack([table["u"].to_numpy(), table["v"].to_numpy()])
    nodes, ends = np.unique(ends, return_inverse=True)
    u, v = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        least = np.minimum(label[u], label[v])
        np.minimum.at(label, label[u], least)
        np.minimum.at(label, label[v], least)
        label = label[label]
        if (label == before).all():
            break
    tied = label != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[label[tied]])], names=["u", "v"])


def connected_components(edges: DataFrame, left: str = "left", right: str = "right",
                         native: bool = False, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """The smallest node reachable from every node that has an edge: ``(node, component)``.

    Each task turns its own edges into stars, as many edges at a time as fit in
    memory (left out with ``native``, which keeps to DataFrame operations and
    takes nodes of any type).  While more than one task is needed, two steps
    follow until all is stars: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Both are a minimum, partly
    computed before the shuffle, and an equi-join, so a node with very many
    edges is spread over tasks.  The number of rounds grows with the logarithm
    of the largest component.
    """
    u, v = F.col("u"), F.col("v")
    edges = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(u != v)
    while True:
        edges = stored(edges, "components")
        tasks = 0 if native else -(-edges.count() // edges_per_task)
        if tasks:
            edges = stored(edges.coalesce(tasks).mapInArrow(_stars, "u long, v long"), "components")
        # In a star every node points once, and at one that points nowhere.
        ends = (edges.select(u.alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
                .unionByName(edges.select(v.alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))))
        if tasks == 1 or ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where(
                "out + in > 1").isEmpty():
            break
        both = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v")))).distinct()
    return (edges.select(u.alias("node"), v.alias("component"))
            .unionByName(edges.select(v.alias("node"), v.alias("component")).distinct()))


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)


def code_points(text: str | Column) -> Column:
    """Length of a text in characters, 0 for null."""
    return F.coalesce(F.length(text), F.lit(0)).cast("long")
