"""Normalization of manually entered codes and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column


def clean_text(text: ColumnLike, default: str | None = None) -> Column:
    """Trim leading and trailing spaces, replacing blanks and nulls with `default`."""
    cleaned = F.nullif(F.trim(as_column(text)), F.lit(""))
    return cleaned if default is None else F.ifnull(cleaned, F.lit(default))


def normalize_name(name: ColumnLike) -> Column:
    """Lowercase a name and strip the quotes, tabs and padding that spreadsheets add."""
    unquoted = F.replace(F.replace(as_column(name), F.lit('"')), F.lit("\t"))
    return F.lower(F.trim(unquoted))


def remove_dashes(account: ColumnLike) -> Column:
    """Remove dashes from an account number, since mapping files use them inconsistently."""
    return F.replace(as_column(account), F.lit("-"))


def global_id(source: ColumnLike, code: ColumnLike) -> Column:
    """Build a `SOURCE-CODE` key that is unique across ERP databases; null if either part is missing."""
    return F.concat(as_column(source), F.lit("-"), F.upper(clean_text(code)))
