"""Text comparison rules of the source database.

The bank's database compared text without regard to letter case or accents
but with significant white space.  Spark's ``UNICODE_CI_AI`` collation gives
the same equality on the JVM side, so grouping and joins keep whole-stage
codegen; only the display form of an email key needs a vectorised helper.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schema import CI_AI


def ci_ai(c: Column | str) -> Column:
    """Text that compares ignoring case and accents; spaces still count."""
    return F.collate(F.col(c) if isinstance(c, str) else c, CI_AI)


def _fold(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip().casefold())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", stripped)


@F.pandas_udf(T.StringType())
def folded_key(s: pd.Series) -> pd.Series:
    """Trimmed, case-folded, accent-free form of a text value (Arrow batches)."""
    return s.map(_fold, na_action="ignore")


def strip_ws(c: Column | str) -> Column:
    """Text with leading and trailing white space (any kind) removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normal_status(c: Column | str) -> Column:
    """Account status with surrounding white space removed, lower case."""
    return F.lower(strip_ws(c))


def normal_type(c: Column | str) -> Column:
    """Audit operation type with surrounding white space removed, upper case."""
    return F.upper(strip_ws(c))
