"""A filter that keeps wide rows out of a shuffle unless their key is likely to be wanted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the table that every task gets, so its size has a bound: 4 MB.
WORDS = 1 << 18


def _place(key: str) -> tuple[Column, Column]:
    code = F.xxhash64(key)
    return F.pmod(code, F.lit(WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")


def with_likely_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the first column of ``wanted``, and a few others by chance.

    Wanted keys set bits of a table of ``WORDS`` words; rows whose bit is not set go. A join on the
    key must follow. With many more than ten million wanted keys, most rows pass.
    """
    word, bit = _place(wanted.columns[0])
    words = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    word, bit = _place(key)
    placed = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(words), "_word")
    return placed.where("shiftright(_bits, _bit) & 1 = 1").select(*rows.columns)
