"""Transform ERP and cube source tables into the conformed input tables that marts read.

The ERP has one table per document type and stock record type. These are unioned into a few tables
with standard column names. A source can run several systems with overlapping keys, so rows
keep their `system_id` and joins are scoped to one source and system.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from tallymill.functions.columns import derive, is_in
from tallymill.functions.parsing import parse_decimal, parse_exact_whole
from tallymill.functions.periods import parse_cube_period
from tallymill.ingest import cube as cube_files
from tallymill.ingest.erp import column_name
from tallymill.operators.currency import FORECAST_RATE
from tallymill.operators.joins import left_join_null_safe
from tallymill.operators.profile import union_all
from tallymill.operators.selection import first_per_key
from tallymill.policy import USD
from tallymill.sources.landing import LoadRejectedError
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import (
    SCHEMAS,
    SOURCE,
    SYSTEM,
    OverlaidTables,
    Tables,
    source_join_keys,
)
from tallymill.staging import cube
from tallymill.staging.erp import DeclaredColumn, StagedErp, typed

# The cube's exchange rate type for currency translation of the financial statements.
STATEMENT_RATE_TYPE = "AverageRate_Fcst"


class TableMapping(NamedTuple):
    """The source ERP table and column mapping for one record type.

    Each target column maps to the declared column of the same name, if there is one, unless `headers`
    overrides its source header or it is listed in `ignored`.
    """

    table: str
    headers: Mapping[str, str]
    ignored: tuple[str, ...] = ()


def _table_mapping(
    table: str, ignored: tuple[str, ...] = (), **headers: str
) -> TableMapping:
    return TableMapping(table, headers, ignored)


_POSTING_PERIOD_HEADERS = {
    "posting_year": "Posting-Year",
    "posting_period": "Posting-Period",
}
_ENTERED_CURRENCY_HEADERS = {
    "currency": "Entered-Currency",
    "currency_rate": "Ent-Currency-Conversion-Rate",
}
_LOT_HEADERS = {
    "lot_code": "Lot-Code",
    "product_key": "Product-Key",
    "packaging_code": "Packaging-Code",
}
ALL = "ALL"

# Source table mappings, keyed by conformed table and then by record type.
TABLE_MAPPINGS = {
    "doc_headers": {
        "ORDER": _table_mapping(
            "ORDER_HDR",
            ("order_num",),
            doc_num="Order-Num",
            party_key="Cust-Key",
            doc_date="Order-date",
            currency="Order-Currency",
            remark="FOB-Remark",
        ),
        "INVOICE": _table_mapping(
            "INVOICE_HDR",
            ("invoice_num",),
            doc_num="Invoice-Num",
            party_key="Cust-Key",
            doc_date="Invoice-Date",
            currency="Invoice-Currency",
            currency_rate="Invoice-Currency-Conversion-Rate",
            cogs_rate="COGS-Currency-Conversion-Rate",
        ),
        "RECEIVABLE": _table_mapping(
            "AROPEN",
            doc_num="Ref-Num",
            invoice_num="Ref-Num",
            party_key="Cust-key",
            doc_date="Ref-date",
            open_amount="Open-amt",
            **_ENTERED_CURRENCY_HEADERS,
        ),
        "VOUCHER": _table_mapping(
            "APINVHDR",
            doc_num="Voucher-Number",
            ref_type="Voucher-Type",
            party_key="Supplier-Key",
            doc_date="Invoice-Date",
            gl_acct_ptr="AP-GL-Acct-Ptr",
            **_ENTERED_CURRENCY_HEADERS,
            **_POSTING_PERIOD_HEADERS,
        ),
        "JOURNAL": _table_mapping(
            "GL_ENTRY_HEADER",
            doc_num="Journal-Number",
            journal_number="Journal-Number",
            doc_date="Transaction-Date",
            created_by="Entered-By",
            **_POSTING_PERIOD_HEADERS,
        ),
    },
    "trade_lines": {
        "ORDER": _table_mapping(
            "ORDER_TRL",
            doc_num="Order-Num",
            facility="Ship-From-Warehouse",
            quantity="Quantity-Open",
        ),
        "INVOICE": _table_mapping(
            "INVOICE_TRL",
            doc_num="Invoice-Num",
            facility="Ship-From-Warehouse",
            quantity="Quantity-Shipped",
        ),
    },
    "journal_lines": {
        ALL: _table_mapping(
            "GL_ENTRY_TRAILER",
            year_period="Posting-Year-Period",
            created_at="Created-Date-Time",
        ),
    },
    "parties": {
        "CUSTOMER": _table_mapping(
            "CUST",
            party_key="Cust-key",
            party_code="Cust-code",
            party_name="cust-name",
            sales_rep="Default-sales-agent-2",
        ),
        "SUPPLIER": _table_mapping(
            "SUPPNAME",
            party_key="Supplier-Key",
            party_code="Supplier-Code",
            party_name="Supplier-Name",
        ),
    },
    "products": {
        ALL: _table_mapping(
            "PRODUCT", product_key="Product-key", dry_pct="UM-Conversion-Percentage"
        )
    },
    "stock_records": {
        "PACK": _table_mapping("PROD_PKG", ("active",)),
        "POOL": _table_mapping("WHS_PROD_PKG"),
        "LOT": _table_mapping(
            "PROD_PKG_WHS_LOT",
            ("supplier_code", "average_cost", "created_date", "remark"),
            quantity="Inv-Amount@1",
            qty_um="Unit-of-Meas",
            pack_measure="Weight",
            measure_um="Weight-UM",
            **_LOT_HEADERS,
        ),
        "MOVE": _table_mapping(
            "INV_TRANSACT",
            quantity="Amount",
            qty_um="Unit-of-Meas",
            pack_measure="Measure",
            measure_um="Cost-UM",
            multiplier="inv-mult@1",
        ),
        "RECEIPT": _table_mapping(
            "BATCH_REC_HDR",
            ("product_key",),
            product_code="Product-Code",
            quantity="Quantity-Manufactured",
            qty_um="Qty-Manufactured-UM",
            journal_number="Posted-Journal-Number",
            **_POSTING_PERIOD_HEADERS,
        ),
    },
}
ERP_LISTS = "erp_lists"
LOOKUP_MAPPINGS = {
    "country": _table_mapping("COUNTRY", code="Country-code", label="Country-name"),
    "packaging": _table_mapping(
        "PACKAGING", code="Packaging-code", factor="Measure", label="Unit-of-Meas"
    ),
    "terms": _table_mapping("PAYMENT_TERMS", code="Terms-code", label="Description"),
    "account": _table_mapping(
        "GL_ACCTS",
        code="GL-Acct-Ptr",
        label="GL-Acct",
        category="Account-Type",
        detail="Description",
    ),
}
DISCRIMINATOR_COLUMNS = {
    "doc_headers": "doc_type",
    "trade_lines": "doc_type",
    "parties": "party_type",
    "stock_records": "record_type",
    "lookups": "list_name",
}
ERP_SOURCE_TABLES = [
    *(
        mapping.table
        for mappings in (*TABLE_MAPPINGS.values(), LOOKUP_MAPPINGS)
        for mapping in mappings.values()
    ),
    "FREE_FIELD_DATA",
    "LOT",
    "REMARKS",
]


class ConformedErp:
    """Builds conformed tables, each with a `system_id` column, from the staged ERP tables."""

    def __init__(self, staged: StagedErp):
        self._staged = staged

    def table(self, name: str) -> DataFrame:
        """Build a table from `TABLE_MAPPINGS`. Its `reason` column names a missing key, or is null for valid rows."""
        df = self._stacked(name, TABLE_MAPPINGS[name])
        null_key_cases = " ".join(
            f"WHEN {key} IS NULL THEN 'no {key}'" for key in (SYSTEM, df.columns[0])
        )
        return derive(df, reason=f"CASE {null_key_cases} END")

    def lists(self) -> DataFrame:
        """Return each system's lookup lists, deduplicated by code by keeping the entry that sorts first."""
        lookups_df = self._stacked("lookups", LOOKUP_MAPPINGS).dropna(
            subset=[SYSTEM, "code"]
        )
        return first_per_key(
            lookups_df,
            ["list_name", SOURCE, SYSTEM, "code"],
            ["factor", "label", "category", "detail"],
        )

    def _stacked(self, name: str, mappings: Mapping[str, TableMapping]) -> DataFrame:
        schema = StructType.fromDDL(f"{SCHEMAS[name]}, {SYSTEM} string")
        return union_all(
            _conform_to_schema(
                self._rows(mapping, schema).withColumn(
                    DISCRIMINATOR_COLUMNS.get(name, "kind"), F.lit(record_type)
                ),
                schema,
            )
            for record_type, mapping in mappings.items()
        )

    def _rows(self, mapping: TableMapping, schema: StructType) -> DataFrame:
        """Read a mapping's source table and enrich it from related ERP tables."""
        target_columns = set(schema.names) - {SOURCE, *mapping.ignored}
        headers_by_name = {
            column.column_name: column.header_name
            for column in self._staged.declared(mapping.table)
        }
        df = self._read(
            mapping.table,
            **{
                name: headers_by_name[name]
                for name in target_columns & headers_by_name.keys()
            }
            | mapping.headers,
        )
        if "posting_year" in mapping.headers:
            year, period = (
                _cast_column(df, name, DecimalType(18, 0))
                for name in _POSTING_PERIOD_HEADERS
            )
            df = derive(df, year_period=year * 100 + period)
        match mapping.table:
            case "CUST":
                return self._with_custom_fields(df, "party_key", program="CUSTFMNT")
            case "PRODUCT":
                return self._with_custom_fields(df, "product_key", program="PRODFMNT")
            case "PROD_PKG_WHS_LOT":
                return df.join(self._lots(), [*_LOT_HEADERS, SYSTEM, SOURCE])
            case "BATCH_REC_HDR":
                return left_join_null_safe(
                    df, self._product_keys(), [SOURCE, SYSTEM, "product_code"]
                )
        return df

    def _with_custom_fields(
        self, master_df: DataFrame, key: str, program: str
    ) -> DataFrame:
        """Add `custom_fields` from the ERP's attribute table, whose keys are strings such as 000042."""
        fields_df = self._read(
            "FREE_FIELD_DATA",
            program_id="Program-ID",
            slot="Sequence-1",
            data_value="Data-Value",
            owner="Data-Key",
        ).filter(F.upper("program_id") == program)
        typed_fields_df = fields_df.withColumns(
            {
                key: parse_exact_whole("string(owner)"),
                "slot": _cast_column(fields_df, "slot", IntegerType()),
            }
        )
        agg_expr = "sort_array(collect_list(struct(program_id, slot, data_value))) AS custom_fields"
        custom_fields_df = (
            typed_fields_df.dropna(subset=[key])
            .groupBy(key, SYSTEM, SOURCE)
            .agg(F.expr(agg_expr))
        )
        typed_master_df = master_df.withColumn(
            key, _cast_column(master_df, key, LongType())
        )
        return derive(
            left_join_null_safe(
                typed_master_df, custom_fields_df, [SOURCE, SYSTEM, key]
            ),
            custom_fields="ifnull(custom_fields, array())",
        )

    def _lots(self) -> DataFrame:
        """Return each lot record with its cost, supplier, creation date and at most one remark."""
        remarks_df = (
            self._read(
                "REMARKS",
                kind="Remark-type",
                internal_key="Remark-Key",
                remark="Remark-Data",
            )
            .filter("upper(kind) = 'LOT' AND internal_key IS NOT NULL")
            .groupBy("internal_key", SYSTEM, SOURCE)
            .agg(F.min("remark").alias("remark"))
        )
        lots_df = self._read(
            "LOT",
            **_LOT_HEADERS,
            supplier_code="Supplier-ID",
            average_cost="average-cost",
            created_date="Created-date",
            internal_key="Internal-Key",
        )
        return left_join_null_safe(
            lots_df, remarks_df, [SOURCE, SYSTEM, "internal_key"]
        )

    def _product_keys(self) -> DataFrame:
        """Return the minimum product key per product code, system and source."""
        products_df = self._read(
            "PRODUCT", product_code="Product-code", key="Product-key"
        ).dropna(subset=["product_code"])
        min_key = F.min(_cast_column(products_df, "key", LongType())).alias(
            "product_key"
        )
        return products_df.groupBy("product_code", SYSTEM, SOURCE).agg(min_key)

    def _read(self, table: str, /, **headers: str) -> DataFrame:
        """Select the source, system and typed `headers`. Raise `LoadRejectedError` if no source exports a header."""
        raw = self._staged.raw(table)
        declared = self._staged.declared(table)
        types = {
            column_name(column.header_name): column.data_type for column in declared
        }
        headers[SYSTEM] = next(
            (column.header_name for column in declared if column.column_name == SYSTEM),
            "System-ID",
        )
        if missing := sorted(
            {
                header
                for header in headers.values()
                if column_name(header) not in raw.columns
            }
        ):
            raise LoadRejectedError(f"{table}: no source exports {', '.join(missing)}")
        columns = [
            DeclaredColumn(header, name, types.get(column_name(header), "text"))
            for name, header in headers.items()
        ]
        return raw.select(SOURCE, *(typed(raw, column) for column in columns))


def build_erp_inputs(conformed: Mapping[str, DataFrame], curated: Tables) -> Tables:
    """Combine the stored `TABLE_MAPPINGS` and `ERP_LISTS` tables with the curated tables to form a build's inputs.

    Marts join on `system_id` wherever their inputs have it, so one query plan handles any number of
    systems. The manually maintained `product_map` lookup supplies each product's unified code and category.
    """
    shared_lookups_df = curated.read("lookups").filter(
        ~is_in("list_name", LOOKUP_MAPPINGS)
    )
    product_map_df = Lookups(shared_lookups_df).table(
        "product_map",
        SOURCE,
        "code AS product_code",
        "label AS unified_code",
        "category",
    )
    products_df = (
        conformed["products"]
        .drop("unified_code", "category")
        .join(product_map_df, source_join_keys("product_code"), "left")
    )
    lookups_df = shared_lookups_df.unionByName(
        conformed[ERP_LISTS], allowMissingColumns=True
    )
    return OverlaidTables(
        {**conformed, "products": products_df, "lookups": lookups_df}, curated
    )


def build_cube_inputs(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the cube marts' inputs from the staged tables. `lookups` contains only exchange rates, at full precision."""

    def conform_table(name: str, df: DataFrame) -> DataFrame:
        return _conform_to_schema(df, StructType.fromDDL(SCHEMAS[name]))

    usd_rates_df = staged[cube_files.RATES].filter(
        f"rate_type = '{STATEMENT_RATE_TYPE}' AND destination_currency = '{USD}'"
    )
    rates_df = derive(
        usd_rates_df,
        list_name=F.lit(FORECAST_RATE),
        year_period=parse_cube_period("time_period"),
    )
    return {
        "cube_facts": conform_table("cube_facts", staged[cube_files.FACTS]),
        "hierarchy_edges": conform_table(
            "hierarchy_edges", staged[cube_files.HIERARCHY]
        ),
        "lookups": rates_df.selectExpr(
            "list_name", "source_currency AS code", "year_period", "rate AS factor"
        ).distinct(),
    }


def conform_cube(raw: Tables, lookups_df: DataFrame) -> dict[str, DataFrame]:
    """Build input tables from the raw cube tables, replacing the forecast rates in `lookups_df` with the cube's."""
    tables = build_cube_inputs(cube.stage_tables(raw))
    rates_df = _conform_to_schema(
        tables["lookups"], StructType.fromDDL(SCHEMAS["lookups"])
    )
    return tables | {
        "lookups": lookups_df.filter(F.col("list_name") != FORECAST_RATE).unionByName(
            rates_df
        )
    }


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *(
            _cast_column(df, field.name, field.dataType).alias(field.name)
            for field in schema
        )
    )


def _cast_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column to `data_type`, or return null if the column is missing.

    For decimal and integer targets, strings must use plain decimal notation and values are rounded half up.
    """
    if name not in df.columns:
        return F.lit(None).cast(data_type)
    if not isinstance(data_type, DecimalType | IntegralType):
        return F.col(name).try_cast(data_type)
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(19, 0)
    )
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).try_cast(decimal_type).try_cast(data_type)
    return parse_decimal(
        F.col(name), decimal_type.precision, decimal_type.scale
    ).try_cast(data_type)
