"""Schemas and readers for the conformed input tables that marts are built from.

Keys, numbers and codes overlap across ERP databases, so joins must include `source_database`,
and `system_id` in tables that have that column. Duplicate keys and orphaned foreign keys are
possible; no job assumes uniqueness or referential integrity.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

SOURCE = "source_database"
SYSTEM = "system_id"
MONTHS = range(1, 13)

_CUSTOM_FIELDS_TYPE = "array<struct<program_id: string, slot: int, data_value: string>>"
_ARCHIVE_SCHEMA = (
    "record_id bigint, file_path string, header_text string, record_text string"
)
_BUDGET_MONTHS_SCHEMA = ", ".join(
    f"{measure}_{month} decimal(18,2)" for measure in ("qty", "rev") for month in MONTHS
)

SCHEMAS = {
    # Orders, invoices, receivables, payable vouchers and journals, distinguished by doc_type.
    "doc_headers": """
        doc_num bigint, source_database string, doc_type string, ref_type string,
        party_key bigint, order_num bigint, invoice_num bigint, journal_number bigint,
        origin string, year_period int, doc_date date, ship_date date, due_date date,
        currency string, currency_rate decimal(18,8), cogs_rate decimal(18,8),
        amount decimal(18,2), open_amount decimal(18,2), gl_acct_ptr string,
        shipto_country string, inv_status string, cancelled boolean, closed boolean,
        created_by string, created_date date, created_date_time string, remark string""",
    # Order and invoice line items.
    "trade_lines": """
        doc_num bigint, source_database string, doc_type string, seq_num int, product_key bigint,
        packaging_code string, prod_pkg_code string, facility string, quantity decimal(18,2),
        qty_um string, gross_price decimal(18,4), price_um string, cogs decimal(18,2),
        cm_dm_type string, order_status string, cancelled boolean, closed boolean""",
    "journal_lines": """
        journal_number bigint, source_database string, origin string, seq_number int,
        gl_acct_ptr string, year_period int, credit_debit string, amount decimal(18,2),
        remark string, created_at timestamp_ntz""",
    # Customers and suppliers, distinguished by party_type.
    "parties": f"""
        party_key bigint, source_database string, party_type string, party_code string,
        party_name string, country string, group_id string, cust_division string,
        industry_code string, sales_rep string, default_terms string,
        custom_fields {_CUSTOM_FIELDS_TYPE}""",
    "products": f"""
        product_key bigint, source_database string, product_code string, product_name string,
        product_class string, product_division string, dry_pct decimal(5,2), unified_code string,
        category string, custom_fields {_CUSTOM_FIELDS_TYPE}""",
    # Lots, cost pools (PACK, POOL), stock movements and production receipts, distinguished by record_type.
    "stock_records": """
        product_key bigint, source_database string, record_type string, packaging_code string,
        prod_pkg_code string, facility string, lot_code string, quantity decimal(18,4),
        qty_um string, pack_measure decimal(18,4), measure_um string, average_cost decimal(18,4),
        standard_cost decimal(18,4), active boolean, supplier_code string, created_date date,
        remark string, module_id string, multiplier int, year_period int, journal_number bigint""",
    "budget_lines": f"""
        source_label string, budget_year int, cust_code string, product_code string,
        price decimal(18,4), {_BUDGET_MONTHS_SCHEMA}""",
    "cube_facts": """
        entity_id bigint, entity_name string, currency string, scenario_id bigint,
        time_period string, account_id bigint, flow_name string, origin string, ic string,
        data_type_name string, district_id bigint, cost_center_id bigint, amount double""",
    "hierarchy_edges": """
        child_id bigint, dimension_type string, parent_id bigint, child_name string,
        child_description string, sibling_sort_order bigint, aggregation int,
        ingested_at timestamp_ntz""",
    "employments": """
        employment_id bigint, employee_id bigint, first_name string, last_name string,
        company_code string, employee_deleted boolean, status_code string, date_in_job date,
        hire_date date, termination_date date, pay_group string, time_code string,
        job_code string, location_code string, org_1 string, org_2 string, org_3 string,
        org_4 string, supervisor_id bigint, annual_salary decimal(18,2), deleted boolean""",
    # All curated lookup lists, one row per list and key.
    "lookups": """
        list_name string, source_database string, code string, year_period int, doc_num bigint,
        factor decimal(18,8), label string, category string, detail string, begin_date date,
        end_date date, deleted boolean""",
    # Paychecks, their earning and deduction lines, and benefit elections, distinguished by record_type.
    "payroll_records": """
        record_id bigint, record_type string, employee_id bigint, pay_date date,
        gross_pay decimal(18,2), tax_amount decimal(18,2), net_pay decimal(18,2), voided boolean,
        pay_id bigint, line_type string, code string, hours decimal(18,2), amount decimal(18,2),
        employer_amount decimal(18,2), dependent_id bigint, plan_code string, start_date date,
        stop_date date, deleted boolean""",
    # Manually maintained names for the product codes shared by all sources.
    "unified_products": "mapping_id bigint, unified_code string, unified_name string",
    # The staged name and data type of each declared ERP column.
    "erp_columns": "table_name string, header_name string, column_name string, data_type string",
    # Archives of landed CSV files, one row per record. erp_records holds ERP documents, master data and inventory.
    "export_records": _ARCHIVE_SCHEMA,
    "erp_records": _ARCHIVE_SCHEMA,
}


def source_join_keys(*keys: str) -> list[str]:
    """Return join keys scoped to a source database.

    The source column goes last. A sort-merge join compares a prefix of its first key before it compares
    full rows, and with only five distinct sources nearly every prefix comparison would be a tie.
    """
    return [*keys, SOURCE]


def site(df: DataFrame) -> list[str]:
    """Return the columns that scope a row's keys: the source database and, if present, the system ID."""
    return [SOURCE, SYSTEM] if SYSTEM in df.columns else [SOURCE]


def site_join_keys(df: DataFrame, *keys: str) -> list[str]:
    """Return join keys scoped to the `site` columns of `df`, ordered as in `source_join_keys`."""
    return [*keys, *reversed(site(df))]


class Tables(Protocol):
    """Interface for reading tables by name."""

    def read(self, name: str) -> DataFrame: ...


class InputTables:
    """Reads each input table from `<location>/<name>.parquet`, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._location}/{name}.parquet"
        )


class CatalogTables:
    """Reads input or raw tables from a Spark catalog schema, such as a replication target."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = schema

    def read(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._schema}.{name}")


class OverlaidTables:
    """Reads from the given `tables` first and delegates any other name to `fallback`."""

    def __init__(self, tables: Mapping[str, DataFrame], fallback: Tables):
        self._tables = tables
        self._others = fallback

    def read(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._others.read(name)
