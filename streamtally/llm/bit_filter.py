"""A blocked Bloom filter made of Spark's bitmaps, for broadcast.

Each value falls on two bits of one block. The filter grows with the number of values up to a fixed
size; beyond it, false positives become more frequent. It never misses a value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import saved

#: Bits in one bitmap of Spark's ``bitmap_construct_agg``.
BLOCK_BITS = 32768
BITS_PER_VALUE = 16
#: 128 MB of filter at most.
MAX_BLOCKS = 32768


def _positions(value: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a value and its two bits there, from one 64-bit hash."""
    h = F.xxhash64(value)
    return F.pmod(h, F.lit(blocks)), F.shiftrightunsigned(h, 34).bitwiseAND(32767), F.shiftrightunsigned(h, 49)


def _bit_is_set(words: Column, position: Column) -> Column:
    # The bytes of a word are in reverse order, and its bits are not.
    return F.getbit(F.get(words, F.shiftright(position, 6).cast("int")), position.bitwiseAND(63).bitwiseXOR(56).cast("int")) == 1


@dataclass
class BitFilter:
    """``bitmaps`` holds at most ``MAX_BLOCKS`` rows (``block``, ``words``) of 4 KB.

    The bits are kept as 64-bit words: Spark copies a whole binary value to look at one of its bytes.
    """

    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BitFilter:
        """Holds every value of ``column``."""
        return cls._made(rows, column, 1)

    @classmethod
    def of_repeats(cls, rows: DataFrame, column: str) -> BitFilter:
        """Holds every value of ``column`` that two or more rows have."""
        return cls._made(rows, column, 2)

    @classmethod
    def _made(cls, rows: DataFrame, column: str, least: int) -> BitFilter:
        blocks = max(1, min(MAX_BLOCKS, -(-rows.count() * BITS_PER_VALUE // BLOCK_BITS)))
        block, first, second = _positions(F.col(column), blocks)
        bits = rows.select(block.alias("block"), F.explode(F.array(first, second)).alias("bit"))
        if least > 1:
            bits = bits.groupBy("block", "bit").agg(F.count("*").alias("hits")).where(F.col("hits") >= least)
        maps = bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
        words = F.expr(f"transform(sequence(0, {BLOCK_BITS // 64 - 1}), i -> bigint(conv(hex(substring(bits, 8 * i + 1, 8)), 16, -10)))")
        return cls(saved(maps.select("block", words.alias("words"))), blocks)

    def flagged(self, rows: DataFrame, column: str, flag: str) -> DataFrame:
        """``rows`` and the boolean ``flag``: false only where the filter lacks the value."""
        block, first, second = _positions(F.col(column), self.blocks)
        found = F.coalesce(_bit_is_set(F.col("words"), first) & _bit_is_set(F.col("words"), second), F.lit(False))
        joined = rows.withColumn("block", block).join(F.broadcast(self.bitmaps), "block", "left")
        return joined.withColumn(flag, found).drop("block", "words")

    def possible(self, rows: DataFrame, column: str) -> DataFrame:
        """The ``rows`` whose value may be in the filter."""
        return self.flagged(rows, column, "possible").where("possible").drop("possible")
