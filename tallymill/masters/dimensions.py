"""Dimension tables built from master data for joining to fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, map_lookup
from tallymill.functions.text import clean_text, normalize_name
from tallymill.operators.selection import first_per_key
from tallymill.policy import CATCH_ALL, CustomField, Policy
from tallymill.sources.literals import create_dataframe
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site

# Reporting defaults for missing attributes. Key order sets the sort order when deduplicating by code.
CUSTOMER_DEFAULTS = {
    "cust_name": "UNKNOWN",
    "cust_group": CATCH_ALL,
    "sales_rep": CATCH_ALL,
}
PRODUCT_DEFAULTS = {
    "product_name": "(No Product Master)",
    "product_segment": CATCH_ALL,
    "product_division": CATCH_ALL,
}


def customers(parties: DataFrame) -> DataFrame:
    """Filter `parties` to customers, renaming the code and name to `cust_code` and `cust_name`."""
    renames = {"party_code": "cust_code", "party_name": "cust_name"}
    return parties.filter("party_type = 'CUSTOMER'").withColumnsRenamed(renames)


def select_suppliers(parties: DataFrame) -> DataFrame:
    """Filter `parties` to suppliers, renaming the code and name to `supplier_code` and `supplier_name`."""
    renames = {"party_code": "supplier_code", "party_name": "supplier_name"}
    return parties.filter("party_type = 'SUPPLIER'").withColumnsRenamed(renames)


def get_custom_field_value(field: CustomField) -> Column:
    """Return a master record's value for `field`: the minimum if several entries match, or null if none do."""
    slot = F.ifnull(
        map_lookup(SOURCE, field.slots, "int"), F.lit(field.other_sources_slot)
    )

    def get_matching_value(entry: Column) -> Column:
        if field.program_in_any_case:
            matches_program = F.upper(entry["program_id"]) == field.program.upper()
        else:
            matches_program = entry["program_id"] == field.program
        return F.when(matches_program & (entry["slot"] == slot), entry["data_value"])

    return F.array_min(F.transform("custom_fields", get_matching_value))


def customer_master(parties: DataFrame, policy: Policy) -> DataFrame:
    """Build the customer dimension with group and segment, plus a placeholder that budget rows can reference."""
    customers_df = derive(
        customers(parties), cust_segment=get_custom_field_value(policy.customer_segment)
    ).selectExpr(
        *site(parties),
        "party_key AS cust_key",
        "cust_code",
        "cust_name",
        "coalesce(group_id, cust_name) AS cust_group",
        "sales_rep",
        "cust_segment",
    )
    values = policy.placeholder_customer
    schema = ", ".join(f"{name} string" for name in values)
    placeholder_df = create_dataframe(
        parties.sparkSession, [tuple(values.values())], schema
    )
    return customers_df.unionByName(placeholder_df, allowMissingColumns=True)


def product_master(products: DataFrame, policy: Policy) -> DataFrame:
    """Build the product dimension, replacing `custom_fields` with the extracted `product_segment`."""
    with_segment = derive(
        products, product_segment=get_custom_field_value(policy.product_segment)
    )
    return with_segment.drop("custom_fields")


def customers_by_code(master: DataFrame) -> DataFrame:
    """Clean `customer_master` and deduplicate it by source and customer code."""
    return _deduplicate_by_code(master, "cust_code", CUSTOMER_DEFAULTS)


def products_by_code(master: DataFrame) -> DataFrame:
    """Clean `product_master` and deduplicate it by source and product code."""
    products = derive(master, product_division="upper(product_division)")
    return _deduplicate_by_code(products, "product_code", PRODUCT_DEFAULTS)


def masters_by_code(customers_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Union `customers_by_code` and `products_by_code` into one reference table for reviewing codes."""
    combined = customers_df.selectExpr("'CUSTOMER'", "*").union(
        products_df.selectExpr("'PRODUCT'", "*")
    )
    return combined.toDF("kind", SOURCE, "code", "name", "grouping_1", "grouping_2")


def team_lookup(lookups: Lookups) -> DataFrame:
    """Map customer groups, cleaned with `normalize_name`, to their sales teams."""
    raw_teams = lookups.entries(
        "team", "code AS cust_group", "label AS team", "category AS focus"
    )
    return derive(raw_teams, cust_group=normalize_name("cust_group")).distinct()


def _deduplicate_by_code(
    master: DataFrame, code_col: str, defaults: dict[str, str]
) -> DataFrame:
    """Keep one cleaned row per source and code. Budget rows only have codes, which can map to several master keys."""
    cleaned = master.select(
        F.upper(clean_text(SOURCE)).alias(SOURCE),
        clean_text(code_col).alias(code_col),
        *(clean_text(name, default).alias(name) for name, default in defaults.items()),
    )
    return first_per_key(
        cleaned.filter(f"{code_col} IS NOT NULL"), [SOURCE, code_col], list(defaults)
    )
