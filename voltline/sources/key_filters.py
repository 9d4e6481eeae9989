"""Bloom filters of stored keys: most new rows are known to be new without reading a table.

Each load has a filter of its own, split into blocks of 32,768 bits.  A key belongs to one
block and sets ``PROBES`` bits there, so that looking it up takes one row of the filter.
A key that was stored is always found; about one in 200 others is found by mistake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a block, as Spark's bitmap functions have them.
BLOCK_BITS = 1 << 15
BITS_PER_KEY = 12
PROBES = 6


def _block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), blocks)


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def key_filter(rows: DataFrame, keys: list[str], load: str) -> DataFrame:
    """The filter ``load, blocks, block, bits`` of the rows' keys."""
    blocks = F.lit(rows.count() * BITS_PER_KEY // BLOCK_BITS + 1)
    # A block's keys come together first: a task that built a part of every block would
    # write as many bytes as the whole filter has.
    placed = rows.select(F.xxhash64(*keys).alias("key")).select(
        "key", _block(F.col("key"), blocks).alias("block")).repartition("block")
    probes = [F.bitmap_construct_agg(bit) for bit in _bits(F.col("key"))]
    return (placed.groupBy("block").agg(F.array(*probes).alias("probes"))
            .select("block", F.explode("probes").alias("bits"))
            .groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
            .select(F.lit(load).alias("load"), blocks.alias("blocks"), "block", "bits"))


def maybe_stored(rows: DataFrame, keys: list[Column], filters: DataFrame) -> DataFrame:
    """The rows whose key one of the filters may hold."""
    loads = filters.select("load", "blocks").distinct().collect()  # one row a load
    if not loads:
        return rows.limit(0)
    each = F.explode(F.array(*[F.struct(F.lit(n.load).alias("load"), F.lit(n.blocks).alias("blocks"))
                               for n in loads]))
    asked = (rows.select(F.xxhash64(*keys).alias("key")).distinct().select("key", each.alias("at"))
             .select("key", "at.load", _block(F.col("key"), F.col("at.blocks")).alias("block")))
    found = asked.join(filters.select("load", "block", "bits"), ["load", "block"])
    for bit in _bits(F.col("key")):
        byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        found = found.where(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1)
    found = found.select(F.col("key").alias("__key")).distinct()
    return rows.join(found, F.xxhash64(*keys) == F.col("__key"), "left_semi")
