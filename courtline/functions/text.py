"""Text column expressions: team names, W-L records, name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

RECORD = r"^([0-9]+)-([0-9]+)$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_team(c: Column) -> Column:
    """Standings team text: trimmed, then one trailing playoff mark '*' removed."""
    return strip_ws(F.regexp_replace(strip_ws(c), r"\*$", ""))


def record_part(c: Column, part: int) -> Column:
    """Wins (part 1) or losses (part 2) of a 'W-L' record; NULL unless digits-digits."""
    return F.when(c.rlike(RECORD), F.regexp_extract(c, RECORD, part).try_cast("int"))


def wins_from_record(c: Column) -> Column:
    return record_part(c, 1)


@pandas_udf(T.StringType())
def nfc_stripped(names: pd.Series) -> pd.Series:
    """Unicode NFC form with outer white space (U+00A0 included) removed.

    Spark SQL has no Unicode normaliser; this Arrow-batched helper runs on the
    executors over a column of names.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())
