"""Helpers shared by the text operators: words as bytes, column names, folds.

Texts are handled as UTF-8 bytes inside tasks.  ``bytes.lower`` and
``bytes.split`` touch only ASCII, which is the word rule the operators use, and
they run at memory speed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_bytes(text: bytes) -> bytes:
    """``text`` lower-cased, byte for byte, with a space for each separator byte."""
    return text.translate(_WORD_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def col(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + re.sub("`", "``", name) + "`")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
