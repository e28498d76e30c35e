"""String features of handles, names and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c: Column | str, null_as_zero: bool) -> Column:
    """Length in code points; NULL stays NULL unless ``null_as_zero``."""
    n = F.length(_col(c))
    return F.coalesce(n, F.lit(0)) if null_as_zero else n


def digit_count(c: Column | str, null_as_zero: bool) -> Column:
    """Number of ASCII digits 0-9; other scripts' digits do not count."""
    n = F.regexp_count(_col(c), F.lit("[0-9]"))
    return F.coalesce(n, F.lit(0)) if null_as_zero else n


def presence_flag(c: Column | str, negate: bool = False) -> Column:
    """True when the value is present (not NULL); ``negate`` tests absence."""
    return _col(c).isNull() if negate else _col(c).isNotNull()


def cell_present(c: Column | str) -> Column:
    """CSV flag: true when the cell is neither NULL nor empty after trimming.

    Only presence counts, so '0' and the text 'NULL' are both true.
    """
    return F.coalesce(F.trim(_col(c)) != F.lit(""), F.lit(False))


def cell_count(c: Column | str) -> Column:
    """CSV count cell as bigint: trimmed integer text, a trailing '.0' allowed, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+(\.0)?$"), F.regexp_replace(t, r"\.0$", "").try_cast("bigint"))
