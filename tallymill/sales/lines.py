"""Order and invoice lines with weights, master data attributes and USD values."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, case_when, is_in
from tallymill.functions.numbers import negate_for_kinds
from tallymill.functions.parsing import ERP_COMPACT_TIMESTAMP_FORMAT, parse_time
from tallymill.functions.periods import date_to_period
from tallymill.functions.units import is_package_unit, to_price_per_kg, to_kg
from tallymill.masters.dimensions import customers
from tallymill.operators.currency import (
    AVERAGE_RATE,
    with_latest_rate,
    with_period_rate,
)
from tallymill.operators.intervals import aggregate_intervals
from tallymill.operators.joins import broadcast_if_small
from tallymill.policy import Policy
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import SOURCE, site_join_keys, source_join_keys, site

OPEN_STATUSES = ("OPEN", "PARTIALLY SHIPPED")
UNSEGMENTED_INVOICE = "OTHER"
NEW_ORDER_SPAN = timedelta(hours=24)
AUDIT_SPAN = timedelta(days=7)

# Descriptive and valuation columns shared by invoice lines and open order lines.
DESCRIPTION_COLUMNS = [
    "division",
    "doc_num",
    "seq_num",
    "order_num",
    "order_date",
    "year_period",
    "cust_code",
    "cust_name",
    "cust_group",
    "sales_rep",
    "country_name",
    "product_code",
    "product_name",
    "prod_pkg_code",
    "segment",
    "product_segment",
    "unified_code",
    "category",
]
VALUATION_COLUMNS = [
    "currency",
    "kg",
    "price_per_kg",
    "cost_per_kg",
    "local_price_per_kg",
    "local_cost_per_kg",
    "usd_price_per_kg",
    "usd_cost_per_kg",
    "local_revenue",
    "local_cogs",
    "revenue",
    "cogs_usd",
    "profit",
]
_CLASS_KEYS = source_join_keys("product_class")


def with_line_weights(trade_lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add `kg` and `price_per_kg` (in document currency), dropping lines with unknown packaging.

    A blank quantity unit means packages. An order's open quantity is stored in its price unit.
    """
    packagings = lookups.entries(
        "packaging",
        *lookups.site,
        "code AS packaging_code",
        "double(factor) AS package_measure",
        "label AS package_um",
    )
    packagings = lookups.joinable(
        lookups.with_factors(packagings, package_factor="package_um")
    )
    lines = lookups.with_factors(
        trade_lines.join(packagings, site_join_keys(packagings, "packaging_code")),
        price_factor="price_um",
        quantity_factor="IF(doc_type = 'INVOICE', qty_um, price_um)",
    )
    package_cols = {
        "package_measure": "package_measure",
        "package_factor": "package_factor",
    }
    in_packages = is_package_unit("qty_um") | F.expr(
        "qty_um IS NULL OR trim(qty_um) = ''"
    )
    return derive(
        lines,
        kg=to_kg(
            "quantity",
            factor="quantity_factor",
            in_packages=in_packages,
            **package_cols,
        ),
        price_per_kg=to_price_per_kg(
            "gross_price",
            factor="price_factor",
            per_package=is_package_unit("price_um"),
            **package_cols,
        ),
    )


class SalesScope:
    """The trade lines (with weights), customers and products in scope for sales reporting.

    Headers are passed to each method so that one instance can serve both a static header table and
    streaming micro-batches. Headers, customers, products and countries are inner joined within each
    site: unmatched lines are dropped, and duplicate join keys produce duplicate lines.
    """

    def __init__(
        self,
        trade_lines: DataFrame,
        parties: DataFrame,
        product_master: DataFrame,
        lookups: Lookups,
    ):
        self._lines = with_line_weights(trade_lines, lookups)
        self._lookups = lookups
        self._customers = lookups.listed(
            customers(parties), "sales_division", "upper(cust_division)"
        ).selectExpr(
            *site(parties),
            "party_key",
            "cust_code",
            "cust_name",
            "coalesce(nullif(group_id, ''), cust_name) AS cust_group",
            "sales_rep",
            "country AS cust_country",
            "upper(industry_code) AS industry",
        )
        products = derive(product_master, product_class="upper(product_class)")
        self._products = lookups.listed(products, "sales_class", "product_class")
        self._countries = lookups.table(
            "country", *lookups.site, "code", "label AS country_name"
        )
        self._rules = _resolve_segment_rules(products, lookups)

    def order_lines(self, headers: DataFrame) -> DataFrame:
        """Return enriched lines for the ORDER `headers`, using the customer's country."""
        orders = headers.filter("doc_type = 'ORDER'").selectExpr(
            *site(headers),
            "doc_num",
            "party_key",
            "ship_date",
            "currency",
            "remark",
            "created_by",
            "created_date",
            "created_date_time",
            "doc_num AS order_num",
            "doc_date AS order_date",
        )
        return self._match("ORDER", orders, "cust_country")

    def invoice_lines(self, headers: DataFrame) -> DataFrame:
        """Return enriched lines for the INVOICE `headers` with a matching order, using the ship-to country."""
        orders = headers.filter("doc_type = 'ORDER'").selectExpr(
            *site(headers), "doc_num AS order_num", "doc_date AS order_date"
        )
        invoices = headers.filter("doc_type = 'INVOICE'").selectExpr(
            *site(headers),
            "doc_num",
            "party_key",
            "order_num",
            "ref_type",
            "year_period",
            "currency",
            "currency_rate",
            "cogs_rate",
            "shipto_country",
            "doc_date AS invoice_date",
            "cancelled AS invoice_cancelled",
        )
        lines = self._match(
            "INVOICE",
            invoices.join(orders, site_join_keys(orders, "order_num")),
            "shipto_country",
        )
        return derive(lines, segment=f"ifnull(segment, '{UNSEGMENTED_INVOICE}')")

    def _match(self, doc_type: str, documents: DataFrame, country: str) -> DataFrame:
        """Join lines to headers and master data. Headers are enriched first, as they have far fewer rows."""
        enriched_headers = documents.join(
            self._customers, site_join_keys(self._customers, "party_key")
        ).join(
            self._countries.withColumnRenamed("code", country),
            site_join_keys(self._countries, country),
        )
        general_rules = self._rules.filter("industry IS NULL").selectExpr(
            *_CLASS_KEYS, "rule AS general_rule"
        )
        lines = (
            self._lines.filter(f"doc_type = '{doc_type}'")
            .join(enriched_headers, site_join_keys(enriched_headers, "doc_num"))
            .join(self._products, site_join_keys(self._products, "product_key"))
            .join(general_rules, _CLASS_KEYS, "left")
            .join(self._rules, [*_CLASS_KEYS, "industry"], "left")
        )
        return derive(
            self._lookups.with_source(lines), segment="least(rule, general_rule).label"
        )


def invoiced_lines(
    invoice_lines: DataFrame, lookups: Lookups, policy: Policy
) -> DataFrame:
    """Compute revenue, cost and profit for each line of a non-cancelled invoice.

    USD sources convert at the invoice's own rate; other sources use the posting month's average rate.
    Price corrections ship no goods, so their `kg` is set to 0 while their revenue is preserved.
    """
    active_lines = invoice_lines.filter(
        f"NOT invoice_cancelled AND year_period > {policy.first_trade_year * 100}"
    )
    local_currency = F.col("local_currency")
    lines = with_period_rate(
        active_lines,
        lookups,
        AVERAGE_RATE,
        currency=local_currency,
        period="year_period",
        name="home_rate",
    )
    lines = derive(
        lines,
        shipped_kg="kg",
        cost_per_kg="ifnull(try_divide(double(cogs), kg), 0)",
        usd_rate=case_when(
            [
                (is_in(SOURCE, policy.dollar_sources), F.expr("double(currency_rate)")),
                (F.expr("upper(currency)") == local_currency, F.expr("home_rate")),
            ],
            default=1.0,
        ),
        direct_quote=is_in(SOURCE, policy.direct_quote_sources),
    )
    to_usd = "IF(direct_quote, {0} * usd_rate, try_divide({0}, usd_rate))".format
    lines = derive(
        lines,
        usd_price_per_kg=to_usd("price_per_kg"),
        usd_cost_per_kg=to_usd("cost_per_kg"),
        local_price_per_kg="price_per_kg * currency_rate",
        local_cost_per_kg="cost_per_kg * cogs_rate",
    )
    lines = derive(
        _with_extended_amounts(lines),
        kg="IF(upper(cm_dm_type) = 'PRICE', 0, kg)",
        dry_kg="kg * dry_pct / 100",
        local_profit_per_kg=negate_for_kinds(
            "local_price_per_kg - local_cost_per_kg", "upper(ref_type)", ["CM"]
        ),
    )
    invoice_cols = [
        "invoice_date",
        "ref_type",
        "shipped_kg",
        "dry_kg",
        "usd_rate",
        "local_profit_per_kg",
    ]
    return lines.selectExpr(
        *site(lines), *DESCRIPTION_COLUMNS, *VALUATION_COLUMNS, *invoice_cols
    )


def get_fiscal_months(headers: DataFrame, lookups: Lookups) -> DataFrame:
    """Map each `ship_date` in the ORDER `headers` to the earliest `fiscal_month` containing it, if any."""
    calendar = lookups.table(
        "calendar", "year_period", "begin_date", "end_date"
    ).dropna()
    orders = headers.filter("doc_type = 'ORDER'")
    agg_expr = "min(year_period) AS fiscal_month"
    return aggregate_intervals(
        orders,
        calendar,
        [],
        agg_expr,
        at="ship_date",
        first="begin_date",
        last="end_date",
    )


def live_order_lines(
    order_lines: DataFrame,
    fiscal_months: DataFrame,
    stock_records: DataFrame,
    lookups: Lookups,
    policy: Policy,
) -> DataFrame:
    """Value the order lines that are neither cancelled nor closed, regardless of order status.

    These lines are not posted yet, so they use the latest exchange rates and the shipping warehouse's
    inventory cost. Their period is looked up in `fiscal_months` by ship date (see `get_fiscal_months`).
    """
    pool_costs = stock_records.filter("record_type = 'POOL'").selectExpr(
        *site(stock_records),
        "prod_pkg_code",
        "facility",
        "standard_cost",
        "average_cost",
    )
    lines = order_lines.filter(
        f"NOT cancelled AND NOT closed AND order_date >= DATE '{policy.first_trade_year}-01-01'"
    ).join(pool_costs, site_join_keys(pool_costs, "prod_pkg_code", "facility"))
    for rate_col, currency in (
        ("order_rate", "upper(currency)"),
        ("home_rate", "local_currency"),
    ):
        lines = with_latest_rate(
            lines, lookups, AVERAGE_RATE, currency=currency, name=rate_col
        )
    fiscal_month = F.when(
        ~is_in(SOURCE, policy.calendar_month_sources), F.expr("fiscal_month")
    )
    lines = derive(
        lines.join(fiscal_months, "ship_date", "left"),
        year_period=F.ifnull(fiscal_month, date_to_period("ship_date")),
        usd_price_per_kg="try_divide(price_per_kg, order_rate)",
        cost_per_kg=F.when(
            is_in(SOURCE, policy.standard_cost_sources),
            F.expr("standard_cost * package_factor"),
        ).otherwise(F.expr("average_cost * price_factor")),
    )
    lines = derive(
        lines,
        local_price_per_kg="usd_price_per_kg * home_rate",
        local_cost_per_kg="cost_per_kg",
        usd_cost_per_kg="try_divide(cost_per_kg, home_rate)",
    )
    order_cols = [
        "ship_date",
        "order_status",
        "created_by",
        "created_date",
        "created_date_time",
        "remark",
    ]
    return _with_extended_amounts(lines).selectExpr(
        *site(lines), *DESCRIPTION_COLUMNS, *VALUATION_COLUMNS, *order_cols
    )


def open_order_lines(active_lines: DataFrame) -> DataFrame:
    """Filter active order lines to those that are open or partially shipped."""
    return active_lines.filter(is_in("upper(order_status)", OPEN_STATUSES))


def filter_recent_orders(orders: DataFrame, now: datetime) -> DataFrame:
    """Return order headers or lines created no earlier than 24 hours before `now`, adding `created_ts`.

    `now` is a wall-clock time in the sources' time zone. Compact timestamps sort lexicographically
    unless they are space-padded, so the scan can be prefiltered without losing matching rows.
    """
    prefilter = f"created_date_time >= '{now - NEW_ORDER_SPAN:%Y%m%d%H}' OR startswith(created_date_time, ' ')"
    df = derive(
        orders.filter(prefilter),
        created_ts=parse_time("trim(created_date_time)", ERP_COMPACT_TIMESTAMP_FORMAT),
    )
    return df.filter(is_new(now))


def is_new(now: datetime) -> Column:
    """Check whether an order's `created_ts` is no earlier than 24 hours before `now`."""
    return F.expr(
        f"created_ts >= TIMESTAMP_NTZ '{now - NEW_ORDER_SPAN:%Y-%m-%d %H:%M:%S}'"
    )


def order_audit(active_lines: DataFrame, as_of: date) -> DataFrame:
    """Return active order lines created in the last seven days, with the user who created them."""
    return active_lines.filter(
        f"created_date >= DATE '{as_of - AUDIT_SPAN}'"
    ).selectExpr(
        *site(active_lines),
        "created_by",
        "created_date",
        "cust_name",
        "order_num",
        "seq_num",
        "revenue",
        "kg",
    )


def _with_extended_amounts(lines: DataFrame) -> DataFrame:
    """Add revenue, COGS and profit from the per-kilogram prices and costs and the line weight."""
    amounts = derive(
        lines,
        local_revenue="local_price_per_kg * kg",
        local_cogs="local_cost_per_kg * kg",
        revenue="usd_price_per_kg * kg",
        cogs_usd="usd_cost_per_kg * kg",
    )
    return derive(amounts, profit="revenue - cogs_usd")


def _resolve_segment_rules(products: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the highest-priority `rule` per source, product class in use and `industry` (null means any).

    A null rule condition is a wildcard, so each source and class pair is expanded into four join keys.
    """
    rules = lookups.table(
        "segment_rule",
        f"array({SOURCE}, category) AS conditions",
        "detail AS industry",
        "struct(isnull(code), code, isnull(label), label) AS rule",
    )
    key_exprs = ", ".join(
        f"array({src}, {cls})"
        for src in (SOURCE, "NULL")
        for cls in ("product_class", "NULL")
    )
    classes = (
        products.select(*_CLASS_KEYS)
        .distinct()
        .selectExpr("*", f"explode(array({key_exprs})) AS conditions")
    )
    top_rules = (
        classes.join(rules, "conditions")
        .groupBy(*_CLASS_KEYS, "industry")
        .agg(F.min("rule").alias("rule"))
    )
    return broadcast_if_small(top_rules)
