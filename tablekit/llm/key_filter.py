"""A bit map of hashed keys that spares rows a shuffle.

Its size is fixed, whatever the number of keys. A row whose key isn't in the map
can be left out before rows meet by key; the few others that pass by chance are
sorted out by the exact step that follows. With very many keys the map fills up
and spares less, but loses nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2^27 bits, 16 MB


class KeyFilter:
    """Built from a column ``key`` of well-mixed 64-bit hashes; ``holds`` runs inside tasks."""

    def __init__(self, keys: DataFrame):
        slot = F.shiftrightunsigned("key", 64 - BITS)
        words = keys.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), slot.bitwiseAND(F.lit(63)).cast("int").alias("place"))
        found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, place)")).alias("bits")).toArrow()
        table = np.zeros(1 << (BITS - 6), dtype=np.int64)
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.table = keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of the unsigned ``keys`` may be in the map."""
        slots = keys >> np.uint64(64 - BITS)
        return (self.table.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
