"""A join prefilter that keeps unmatched rows out of the shuffle when the other side is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the bitmap, each holding 64 bits.
_CELLS = 1 << 21


class BitmapFilter:
    """A broadcast, single-hash Bloom filter over one key column. Its size is bounded regardless of the key count.

    There are no false negatives, and the false positive rate is 1 in 130 for a million keys. As the key count
    approaches a billion, the filter saturates and passes every row, leaving all the work to the downstream join.
    """

    def __init__(self, keys_df: DataFrame, column: str):
        key_hash = F.xxhash64(column)
        self._cell = F.pmod(F.shiftright(key_hash, 6), F.lit(_CELLS)).alias("cell")
        self._bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(key_hash, F.lit(64)).cast("int"),
        )
        self._bitmap = keys_df.groupBy(self._cell).agg(
            F.bit_or(self._bit).alias("bits")
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that might match a key. The key column in `df` must have the same name and type."""
        return self._select(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match any key."""
        return self._select(df, False)

    def _select(self, df: DataFrame, might_match: bool) -> DataFrame:
        is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(self._bit) != 0
        joined = df.select("*", self._cell).join(
            F.broadcast(self._bitmap), "cell", "left"
        )
        return joined.where(is_set == might_match).drop("cell", "bits")
