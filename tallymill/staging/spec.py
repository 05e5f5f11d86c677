"""Column specifications that define each staged table as a single projection of its raw table."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import parsing
from tallymill.functions.parsing import Parser
from tallymill.functions.text import clean_text


def decimal_parser(precision: int, scale: int) -> Parser:
    return partial(parsing.parse_decimal, precision=precision, scale=scale)


def _passthrough(text: Column) -> Column:
    return text


def _parse_flag_default_false(text: Column) -> Column:
    return parsing.parse_flag(text, parsing.TRUE_FALSE).eqNullSafe(True)


PASSTHROUGH = _passthrough
TEXT = clean_text
INT = partial(parsing.parse_whole, integer_type="int")
BIGINT = partial(parsing.parse_whole, integer_type="bigint")
MONEY = decimal_parser(38, 2)
MEASURE = decimal_parser(38, 4)
RATE = decimal_parser(18, 8)
DATE = partial(parsing.parse_date, layout=parsing.ERP_TIMESTAMP_FORMAT)
TIME = partial(parsing.parse_time, layout=parsing.ERP_TIMESTAMP_FORMAT)
PACKED_TIME = partial(parsing.parse_time, layout=parsing.ERP_COMPACT_TIMESTAMP_FORMAT)
TRUE_FALSE = partial(parsing.parse_flag, dialect=parsing.TRUE_FALSE)
YES_NO = partial(parsing.parse_flag, dialect=parsing.YES_NO)
ANY_FLAG = partial(parsing.parse_flag, dialect=parsing.ANY_FLAG)
FLAG_DEFAULT_FALSE = _parse_flag_default_false


def numbered_columns(prefix: str, count: int, parser: Parser) -> dict[str, Parser]:
    """Map the flattened array columns `<prefix>_1` through `<prefix>_<count>` to `parser`."""
    return {f"{prefix}_{n}": parser for n in range(1, count + 1)}


@dataclass(frozen=True)
class TableSpec:
    """Parsing rules for the columns of a raw table.

    Columns listed in `columns` are always in the output, filled with nulls if no source exports them.
    Other columns use the first matching wildcard pattern in `conventions`, falling back to `default`,
    so new source columns are staged without a code change.
    """

    columns: Mapping[str, Parser] = field(default_factory=dict)
    conventions: Mapping[str, Parser] = field(default_factory=dict)
    default: Parser = TEXT

    def parser(self, name: str) -> Parser:
        if name in self.columns:
            return self.columns[name]
        matching_parsers = (
            parser
            for pattern, parser in self.conventions.items()
            if fnmatchcase(name, pattern)
        )
        return next(matching_parsers, self.default)

    def apply(self, raw_df: DataFrame, *, listed_only: bool = False) -> DataFrame:
        """Parse `raw_df` into typed columns, keeping every row. With `listed_only`, select only `columns`."""
        raw_columns = raw_df.columns
        output_columns = (
            self.columns
            if listed_only
            else dict.fromkeys([*raw_columns, *self.columns])
        )
        source_exprs = {
            name: f"`{name}`" if name in raw_columns else "string(NULL)"
            for name in output_columns
        }
        return raw_df.select(
            *(
                self.parser(name)(F.expr(expr)).alias(name)
                for name, expr in source_exprs.items()
            )
        )
