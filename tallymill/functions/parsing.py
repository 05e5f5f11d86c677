"""Parsers for exported strings. Each returns null on malformed input unless wrapped in `make_strict_parser`."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column

Parser = Callable[[Column], Column]

# Datetime formats of the ERP, cube and HR exports and the manually maintained lookup files.
ERP_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSS"
ERP_COMPACT_TIMESTAMP_FORMAT = "yyyyMMddHH:mm:ss"
ERP_COMPACT_DATE_FORMAT = "yyyyMMdd"
CUBE_TIMESTAMP_FORMAT = "M/d/yyyy h:mm:ss a"
HR_DATE_FORMAT = "MM/dd/yyyy"
HR_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
LOOKUP_DATE_FORMAT = "yyyy-MM-dd"

DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *\z"
FLOAT_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"^ *([+-]?\d+)(\.0*)? *\z"


class BooleanFormat(NamedTuple):
    """The uppercase tokens that an export uses for true and false."""

    true: tuple[str, ...]
    false: tuple[str, ...]


TRUE_FALSE = BooleanFormat(("TRUE",), ("FALSE",))
YES_NO = BooleanFormat(("YES",), ("NO",))
ANY_FLAG = BooleanFormat(("YES", "Y", "TRUE", "T", "1"), ("NO", "N", "FALSE", "F", "0"))


def parse_flag(text: ColumnLike, dialect: BooleanFormat) -> Column:
    """Parse a nullable boolean. Tokens not in `dialect` become null rather than false."""
    token = F.upper(F.trim(as_column(text)))
    return F.when(token.isin(*dialect.true), True).when(
        token.isin(*dialect.false), False
    )


def parse_decimal(text: ColumnLike, precision: int, scale: int) -> Column:
    """Parse a plain decimal string, rounding half up; null on malformed input or overflow."""
    number = F.regexp_substr(as_column(text), F.lit(DECIMAL_PATTERN))
    return number.try_cast(f"decimal({precision},{scale})")


def parse_whole(text: ColumnLike, integer_type: str = "bigint") -> Column:
    """Parse a plain decimal string as an integer, rounding half up."""
    return parse_decimal(text, 19, 0).try_cast(integer_type)


def parse_exact_whole(text: ColumnLike, integer_type: str = "bigint") -> Column:
    """Parse a plain decimal string as an integer, returning null for any nonzero fractional part."""
    return F.regexp_extract(as_column(text), INTEGER_PATTERN, 1).try_cast(integer_type)


def parse_float(text: ColumnLike) -> Column:
    """Parse a decimal string with an optional exponent. Unlike Spark's cast, reject NaN, 12d and 0x1p3."""
    number = F.regexp_substr(as_column(text), F.lit(FLOAT_PATTERN)).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_time(text: ColumnLike, layout: str) -> Column:
    """Parse a string that exactly matches the format `layout` as a TIMESTAMP_NTZ.

    The value is parsed as UTC and rebuilt as an offset from the epoch. Parsing in the session time
    zone would shift timestamps that fall in a daylight saving gap.
    """
    matched_text = F.regexp_substr(as_column(text), F.lit(_format_to_regex(layout)))
    utc_timestamp = F.try_to_timestamp(
        F.concat(matched_text, F.lit(" Z")), F.lit(f"{layout} X")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)


def parse_date(text: ColumnLike, layout: str) -> Column:
    """Parse a string that exactly matches the format `layout` as a date."""
    return parse_time(text, layout).cast("date")


def make_strict_parser(parser: Parser, description: str) -> Parser:
    """Wrap `parser` to fail the job on a malformed value, regardless of the session's ANSI mode."""

    def parse(text: Column) -> Column:
        parse_error = F.raise_error(F.concat(F.lit(f"Malformed {description}: "), text))
        return F.when(text.isNotNull(), F.coalesce(parser(text), parse_error))

    return parse


def _format_to_regex(layout: str) -> str:
    """Build a regex that enforces field widths, which Spark's datetime parser does not check."""

    def field_to_regex(match: re.Match[str]) -> str:
        token = match.group()
        if token == "a":
            return "[AaPp][Mm]"
        return r"\d{1,2}" if len(token) == 1 else rf"\d{{{len(token)}}}"

    return (
        "^"
        + re.sub(r"([yMdHhmsSa])\1*", field_to_regex, layout).replace("'", "")
        + r"\z"
    )
