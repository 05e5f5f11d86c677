"""Staging of the ERP tables. Invalid values become null and never cause a row to be dropped.

Data types cannot be inferred from header names, so they are declared in the `erp_columns` table.
The four tables that reports read directly also have a fixed schema here.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.functions.parsing import (
    ERP_COMPACT_DATE_FORMAT,
    Parser,
    parse_date,
    parse_exact_whole,
)
from tallymill.ingest.erp import LINEAGE_COLUMNS, column_name
from tallymill.sources.tables import SOURCE, Tables
from tallymill.staging.spec import (
    ANY_FLAG,
    BIGINT,
    DATE,
    INT,
    MEASURE,
    MONEY,
    PACKED_TIME,
    TEXT,
    TIME,
    TRUE_FALSE,
    FLAG_DEFAULT_FALSE,
    PASSTHROUGH,
    YES_NO,
    TableSpec,
    decimal_parser,
    numbered_columns,
)

PERIODS_PER_YEAR = 13
FIRST_BALANCE_YEAR = 2022

# Supported declared types, in addition to decimal(p,s). Unrecognized types default to trimmed text.
PARSERS_BY_TYPE = {
    "raw": PASSTHROUGH,
    "time": TIME,
    "date": DATE,
    "packed_time": PACKED_TIME,
    "flag_true_false": TRUE_FALSE,
    "flag_yes_no": YES_NO,
    "flag_any": ANY_FLAG,
    "flag_true_only": FLAG_DEFAULT_FALSE,
}


class DeclaredColumn(NamedTuple):
    """A column declaration: source header, staged column name and data type."""

    header_name: str
    column_name: str
    data_type: str

    def parser(self) -> Parser:
        decimal_match = re.fullmatch(r"decimal\((\d+), *(\d+)\)", self.data_type)
        return (
            decimal_parser(*map(int, decimal_match.groups()))
            if decimal_match
            else PARSERS_BY_TYPE.get(self.data_type, TEXT)
        )


def collect_declared_columns(erp_columns: DataFrame) -> dict[str, list[DeclaredColumn]]:
    """Return the declared columns by uppercase table name. As schema metadata, they are collected to the driver."""
    declared: dict[str, list[DeclaredColumn]] = {}
    for table, *fields in sorted(
        erp_columns.select("table_name", *DeclaredColumn._fields).collect()
    ):
        declared.setdefault(table.upper(), []).append(DeclaredColumn(*fields))
    return declared


class StagedErp:
    """Stages raw ERP tables by parsing their columns to the declared types."""

    def __init__(self, raw: Tables, erp_columns: DataFrame):
        self._read = cache(raw.read)
        self._declared = collect_declared_columns(erp_columns)

    def tables(self) -> list[str]:
        return list(self._declared)

    def declared(self, table: str) -> list[DeclaredColumn]:
        return self._declared.get(table.upper(), [])

    def raw(self, table: str) -> DataFrame:
        return self._read(table.lower())

    def stage(
        self, table: str, parser: Parser | None = None, *, declared_only: bool = False
    ) -> DataFrame:
        """Return a table's typed columns along with its lineage columns.

        Undeclared columns are kept as trimmed text unless `declared_only` is set. `parser` overrides all types.
        """
        raw = self.raw(table)
        declared = self.declared(table)
        known_names = {
            SOURCE,
            *LINEAGE_COLUMNS,
            *(column_name(column.header_name) for column in declared),
        }
        staged_names = {column.column_name for column in declared}
        undeclared_names = (
            []
            if declared_only
            else [name for name in raw.columns if name not in known_names]
        )
        undeclared = [
            DeclaredColumn(
                name, f"{name}_undeclared" if name in staged_names else name, "text"
            )
            for name in undeclared_names
        ]
        return raw.select(
            SOURCE,
            *(typed(raw, column, parser) for column in declared + undeclared),
            *LINEAGE_COLUMNS,
        )


def typed(
    raw: DataFrame, column: DeclaredColumn, parser: Parser | None = None
) -> Column:
    """Parse a declared column from a raw table. A column that no source exports is read as null."""
    name = column_name(column.header_name)
    raw_value = F.expr(f"`{name}`" if name in raw.columns else "string(NULL)")
    return (parser or column.parser())(raw_value).alias(column.column_name)


def _assign_parser(parser: Parser, column_names: str) -> dict[str, Parser]:
    return dict.fromkeys(column_names.split(), parser)


_FIXED_COLUMNS: Mapping[str, Mapping[str, Parser]] = {
    "AUDIT_ORDER": {
        **_assign_parser(TEXT, "table_name field_name unique_string"),
        "old_value": decimal_parser(8, 0),
        "update_by": TEXT,
        "update_date_time": PASSTHROUGH,
    },
    "CUST_PROD_PRICE": {
        **_assign_parser(TEXT, "cust_id product_code prod_pkg_code"),
        "sale_measure": decimal_parser(18, 2),
        **_assign_parser(TEXT, "sale_um currency"),
        **_assign_parser(DATE, "from_date to_date"),
        "current_price": YES_NO,
        "active": ANY_FLAG,
        **numbered_columns("breaks_price", 3, MEASURE),
    },
    "ARCASH": {
        "cust_key": BIGINT,
        **_assign_parser(TEXT, "ref_num ref_type"),
        "payment_date": DATE,
        **_assign_parser(MONEY, "payment_amount discount_amt"),
        **_assign_parser(TEXT, "write_off_remark payment_method"),
        "posted_to_gl": TRUE_FALSE,
        "year_period": INT,
    },
    "GL_DATA": {
        **_assign_parser(PASSTHROUGH, "system_id gl_acct_ptr"),
        "gl_year": partial(parse_exact_whole, integer_type="int"),
        **_assign_parser(decimal_parser(18, 2), "debit_fwd credit_fwd"),
        **numbered_columns("debits", PERIODS_PER_YEAR, decimal_parser(18, 2)),
        **numbered_columns("credits", PERIODS_PER_YEAR, decimal_parser(18, 2)),
    },
}


def cash_receipts(raw: DataFrame, site: Sequence[str] = (SOURCE,)) -> DataFrame:
    """Stage customer payments, including the `site` columns that scope their customer keys."""
    return _select_listed_columns("ARCASH", raw, site)


def customer_prices(raw: DataFrame) -> DataFrame:
    """Stage the agreed prices per customer and package, including their quantity breaks."""
    return _select_listed_columns("CUST_PROD_PRICE", raw)


def order_changes(raw: DataFrame) -> DataFrame:
    """Stage the order change log. The date is parsed separately because some entries have no time component."""
    return derive(
        _select_listed_columns("AUDIT_ORDER", raw).withColumnRenamed(
            "update_date_time", "update_raw"
        ),
        update_ts=PACKED_TIME("update_raw"),
        update_date=parse_date("left(update_raw, 8)", ERP_COMPACT_DATE_FORMAT),
    )


def period_balances(raw: DataFrame, first_year: int = FIRST_BALANCE_YEAR) -> DataFrame:
    """Compute debit minus credit per account and year, one column per period. `per_0` is the opening balance."""
    debit_credit_pairs = [("debit_fwd", "credit_fwd")]
    debit_credit_pairs += [
        (f"debits_{period}", f"credits_{period}")
        for period in range(1, PERIODS_PER_YEAR + 1)
    ]
    balance_exprs = [
        f"ifnull({debit}, 0) - ifnull({credit}, 0) AS per_{period}"
        for period, (debit, credit) in enumerate(debit_credit_pairs)
    ]
    filtered_df = _select_listed_columns("GL_DATA", raw).filter(
        f"gl_year >= {first_year}"
    )
    return filtered_df.selectExpr(
        SOURCE, "system_id", "gl_acct_ptr", "gl_year AS fiscal_year", *balance_exprs
    )


def _select_listed_columns(
    table: str, raw: DataFrame, site: Sequence[str] = (SOURCE,)
) -> DataFrame:
    """Select and parse only the `site` columns and the table's fixed columns, to guard against schema drift."""
    return TableSpec({**dict.fromkeys(site, TEXT), **_FIXED_COLUMNS[table]}).apply(
        raw, listed_only=True
    )
