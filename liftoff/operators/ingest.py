"""Typing raw records: launches and the satellite catalogue.

Raw launch text carries missing-value tokens ('NA', 'None', empty strings, ...),
doubles carry NaN and dates come in several spellings. Ingest turns all of these into
SQL nulls so later aggregates never see NaN, keeps every row (bad values only become
null) and keeps all other values exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from liftoff.functions.dates import parse_iso_date, parse_iso_timestamp
from liftoff.functions.numeric import nan_to_null
from liftoff.functions.text import normalize_header, null_missing_tokens


def clean_missing(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Null the missing-value tokens in text columns and NaN in floating columns."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in skip:
            cols.append(c)
        elif isinstance(field.dataType, StringType):
            cols.append(null_missing_tokens(c).alias(field.name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def clean_launches(raw: DataFrame) -> DataFrame:
    """Typed launch records: tokens and NaN to null, ``date`` parsed to TIMESTAMP_NTZ.

    Column names and order are kept; one output row per input row.
    """
    df = clean_missing(raw, skip=("date",))
    if "date" in df.columns and isinstance(df.schema["date"].dataType, StringType):
        df = df.withColumn("date", parse_iso_timestamp(F.col("date")))
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the header normalization (trim, ' ' to '_', drop '(' ')' '.')."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def clean_satellites(raw: DataFrame) -> DataFrame:
    """Typed satellite catalogue: normalized names, NaN to null, launch date as DATE.

    Text is kept exactly (commas, quotes, trailing spaces, non-ASCII letters).
    """
    df = normalize_headers(raw)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name == "date_of_launch" and isinstance(field.dataType, StringType):
            cols.append(parse_iso_date(c).alias(field.name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)
