"""Audit of which invoice lines the inner joins in `invoiced_lines` keep, silently drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions, case_when
from tallymill.masters.dimensions import customers
from tallymill.operators.joins import left_join_null_safe
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import site_join_keys, site


def join_lines_to_headers(trade_lines: DataFrame, doc_headers: DataFrame) -> DataFrame:
    """Compute `line_count` per invoice, product and packaging, then left join every matching invoice header.

    No shuffle is needed when the tables are bucketed by document.
    """
    document_keys = site_join_keys(trade_lines, "doc_num")
    grouped_lines = trade_lines.filter("doc_type = 'INVOICE'").groupBy(
        *document_keys, "product_key", "packaging_code"
    )
    invoice_headers = doc_headers.filter("doc_type = 'INVOICE'").selectExpr(
        *document_keys,
        "order_num",
        "party_key",
        "shipto_country",
        "cancelled",
        "year_period",
        "true AS has_header",
    )
    return grouped_lines.agg(F.expr("count(*) AS line_count")).join(
        invoice_headers, document_keys, "left"
    )


def invoice_line_outcomes(
    trade_lines: DataFrame,
    doc_headers: DataFrame,
    parties: DataFrame,
    products: DataFrame,
    lookups: Lookups,
    policy: Policy,
) -> DataFrame:
    """Return the input `line_count` and the resulting `mart_rows` per invoice and `outcome`.

    A dropped line's outcome is the first check after which no combination of matches remains. Other lines
    are KEPT, or MULTIPLIED by duplicate join keys. Join fan-out is counted without being materialized.
    """
    checks = {
        "NO_HEADER": "has_header",
        "NO_ORDER": "n_orders > 0",
        "NO_CUSTOMER": "n_customers IS NOT NULL",
        "NO_PRODUCT": "n_products IS NOT NULL",
        "NO_PACKAGING": "n_packagings > 0",
        "NO_COUNTRY": "n_countries > 0",
        "OUT_OF_SCOPE": "n_customers > 0 AND n_products > 0",
        "CANCELLED": "NOT cancelled",
        "BAD_PERIOD": f"year_period > {policy.first_trade_year * 100}",
    }
    all_customers = customers(parties)
    in_scope_products = lookups.listed(products, "sales_class", "upper(product_class)")
    orders = doc_headers.filter("doc_type = 'ORDER'").selectExpr(
        *site(doc_headers), "doc_num AS order_num"
    )
    packagings = lookups.entries("packaging", *lookups.site, "code AS packaging_code")
    countries = lookups.entries("country", *lookups.site, "code AS shipto_country")
    match_counts = [
        _count_per_key(orders, "order_num", "n_orders"),
        _count_per_key(
            all_customers,
            "party_key",
            "n_customers",
            lookups.listed(all_customers, "sales_division", "upper(cust_division)"),
        ),
        _count_per_key(products, "product_key", "n_products", in_scope_products),
        lookups.joinable(_count_per_key(packagings, "packaging_code", "n_packagings")),
        lookups.joinable(_count_per_key(countries, "shipto_country", "n_countries")),
    ]
    lines = join_lines_to_headers(trade_lines, doc_headers)
    for counts in match_counts:
        lines = left_join_null_safe(lines, counts, counts.columns[:-1])

    failure_cases = (
        (f"({condition}) IS NOT TRUE", index)
        for index, condition in enumerate(checks.values())
    )
    fanout_expr = " * ".join(counts.columns[-1] for counts in match_counts)
    document_keys = [*site(trade_lines), "doc_num"]
    check_results = (
        derive(lines, n_met=case_when(failure_cases, default=len(checks)))
        .groupBy(*document_keys, "product_key", "packaging_code", "line_count")
        .agg(
            *parse_expressions(
                "max(n_met) AS n_met",
                f"sum(IF(n_met = {len(checks)}, {fanout_expr}, 0)) AS copies",
            )
        )
    )
    outcome = F.ifnull(
        F.get(F.lit(list(checks)), "n_met"),
        F.expr("IF(copies = 1, 'KEPT', 'MULTIPLIED')"),
    )
    return check_results.groupBy(*document_keys, outcome.alias("outcome")).agg(
        *parse_expressions(
            "sum(line_count) AS line_count", "sum(line_count * copies) AS mart_rows"
        )
    )


def _count_per_key(
    df: DataFrame, key_col: str, count_col: str, in_scope: DataFrame | None = None
) -> DataFrame:
    """Count rows for each non-null key in `df`, or only `in_scope` rows if given. The count is the last column."""
    keys = [*site(df), key_col]
    indicators = df.selectExpr(*keys, f"{int(in_scope is None)} AS vote")
    if in_scope is not None:
        indicators = indicators.union(in_scope.selectExpr(*keys, "1"))
    return indicators.dropna().groupBy(*keys).agg(F.sum("vote").alias(count_col))
