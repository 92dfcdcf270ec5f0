"""CSV files: reading with a header, writing with a header.

Writes keep text exactly: leading and trailing spaces are not trimmed, quotes are
doubled, fields with commas or line breaks are quoted, an empty string is written
as "" while null is written as nothing, and timestamps carry microseconds. Reads
parse the same layout back (multi-line records allowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftoff.operators.ingest import clean_missing

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The CSV parser reports an unquoted empty field (how nulls are written) as this
# marker and a quoted "" as an empty string; only the marker is read as null.
_NULL_MARK = "\u0000null\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


# A file whose records may hold line breaks is read by one task, so no file gets more rows than this.
ROWS_PER_FILE = 250_000


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False, compression: str = "none", rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write df as CSV files with a header line; ``overwrite`` replaces the folder's content.

    ``single_file`` coalesces to one task and suits only small outputs (reports). Other
    outputs get a new file after every ``rows_per_file`` rows. ``compression`` (such as
    ``gzip``) suits large outputs; read_csv reads them alike.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .options(**_COMMON)
        .option("maxRecordsPerFile", 0 if single_file else rows_per_file)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: bool = False,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header. With no schema the types are inferred.

    ``null_tokens`` turns the missing-value tokens (NA, None, ...) and NaN into nulls,
    as raw input files need. ``types`` then fixes the types of the columns it names, so
    that every delivery of a table has the same; only other columns are inferred.
    """
    reader = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARK)
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif not null_tokens:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        df = clean_missing(df)
        if schema is None:  # a token in a numeric column must not make it text
            df = clean_missing(_infer_types(df, types or {}))
    return df


def _infer_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types, and others whose every value is a whole number, a number or a timestamp to that."""
    kinds = {"bigint": r"[+-]?\d{1,18}", "double": r".*", "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:.*"}
    fits = {
        (c, kind): F.coalesce(F.every(F.when(F.col(f"`{c}`").isNotNull(), F.col(f"`{c}`").rlike(f"^{form}$") & F.col(f"`{c}`").try_cast(kind).isNotNull())), F.lit(False))
        for c in df.columns
        if c not in types
        for kind, form in kinds.items()
    }
    found = df.agg(*[fit.alias(str(i)) for i, fit in enumerate(fits.values())]).first() if fits else ()
    types = dict(types)
    for (column, kind), fit in zip(fits, found, strict=True):
        if fit:
            types.setdefault(column, kind)
    return df.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in df.columns])
