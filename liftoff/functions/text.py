"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in raw launch records (besides the empty string).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Java regex classes with Unicode white space (the (?U) flag widens \s).
_INNER_SPACE = r"(?U)\s+"
# White space characters removed from both ends of text: ASCII controls and the
# Unicode space separators.
WHITE_SPACE = "\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680" + "".join(
    chr(c) for c in range(0x2000, 0x200B)
) + "\u2028\u2029\u202f\u205f\u3000"


def null_missing_tokens(col: Column) -> Column:
    """Null out empty strings and the missing-value tokens; keep all other text exactly."""
    return F.when(col.isin(*MISSING_TOKENS) | (col == F.lit("")), F.lit(None).cast("string")).otherwise(col)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike F.trim's spaces only)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only white space."""
    return col.isNull() | (strip_space(col) == F.lit(""))


def fold_text(col: Column) -> Column:
    """Trim, collapse inner white space to one space, and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(strip_space(col), _INNER_SPACE, " "))


def normalize_header(name: str) -> str:
    """Column-name normalization: trim, spaces to '_', drop '(', ')' and '.'; case stays."""
    out = name.strip().replace(" ", "_")
    for ch in "().":
        out = out.replace(ch, "")
    return out
