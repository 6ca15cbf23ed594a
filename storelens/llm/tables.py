"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.runtime import run_dir


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a corpus location."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the session's shared checkpoint folder and reread.

    Later steps read the written columns instead of computing ``df`` again, also
    after the loss of executors.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter that :func:`maybe_among` sends to every task.
FILTER_BITS = 24


def maybe_among(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``df`` with ``_maybe``: false where ``column`` is surely none of the values of ``wanted``.

    The values' hashes are kept as bits of a table of bounded size, so ``df`` is not
    shuffled. The more values there are, the more others pass too. A null never passes.
    """
    value = wanted.columns[0]
    place = lambda c: F.shiftright(F.xxhash64(c), 6).bitwiseAND(F.lit((1 << FILTER_BITS - 6) - 1))
    bit = F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    held = wanted.select(place(value).alias("_place"), F.xxhash64(value).alias("_hash"))
    held = held.groupBy("_place").agg(F.bit_or(bit).alias("_bits"))
    marked = df.withColumns({"_place": place(column), "_hash": F.xxhash64(column)}).join(F.broadcast(held), "_place", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)) & F.col(column).isNotNull()
    return marked.withColumn("_maybe", found).drop("_place", "_hash", "_bits")


def remainder(id_column: Column, modulus: int) -> Column:
    """A document's fold: the CRC-32 of its id, as text, modulo ``modulus`` (a null id as empty text)."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % modulus


def bounded_sample(df: DataFrame, stratum: str, most: int, key: str) -> DataFrame:
    """At most ``most`` rows of each stratum, chosen by a hash of ``key``.

    A first draw with a little more than the wanted rate keeps the rows that are ranked
    within a stratum few, whatever the stratum's size.
    """
    sizes = df.groupBy(F.col(stratum).alias("_stratum")).agg(F.count("*").alias("_size"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), key), 11) / F.lit(float(1 << 53))
    near = df.join(F.broadcast(sizes), df[stratum] == sizes["_stratum"]).where(draw * F.col("_size") < most * 1.2 + 20)
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy(F.xxhash64(F.lit(3), key), key))
    return near.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank", "_size", "_stratum")
