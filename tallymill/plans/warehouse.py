"""Warehouse table definitions and their dependencies.

The subject-area packages provide DataFrame transformations, and this module is the only place
that wires them together. A `Warehouse` computes a table from the inputs whenever it is used;
`tallymill.plans.storage.WarehouseBuild` also materializes it.
"""

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tallymill.aging import discounts, open_items
from tallymill.concurrency import run_concurrently
from tallymill.consolidation import dimensions as trees
from tallymill.consolidation import statements
from tallymill.functions.periods import period_at
from tallymill.ingest.raw import ArchivedTables
from tallymill.inventory import fifo, movement, stock
from tallymill.ledger import accounts, counterparties, postings
from tallymill.masters import dimensions as masters
from tallymill.policy import Policy
from tallymill.production import output, spend, variances, windows
from tallymill.sales import (
    backlog,
    budget,
    facts,
    lines,
    order_history,
    prices,
    scorecards,
)
from tallymill.sources.lookups import Lookups
from tallymill.sources.tables import InputTables, Tables
from tallymill.staging.erp import cash_receipts
from tallymill.staging.tables import stage_table
from tallymill.workforce import employees, payroll, register

# Default reporting time for the named queries. Jobs always receive theirs explicitly.
REPORTING_TIME = datetime(2026, 8, 14, 15)
LEDGER_MONTHS = 12


class Table:
    """Descriptor that holds a warehouse table's name and subject area, and resolves to its DataFrame."""

    def __init__(
        self,
        area: str,
        compute: Callable[["Warehouse"], DataFrame],
        is_mart: bool,
        cluster_by: str = "",
    ):
        self.name = compute.__name__
        self.area = area
        self.compute = compute
        self.is_mart = is_mart
        self.cluster_by = cluster_by

    def __get__(self, warehouse: "Warehouse | None", owner: type) -> Any:
        return self if warehouse is None else warehouse.provide(self)


def mart(area: str, cluster_by: str = "") -> Callable[[Callable], Table]:
    """Declare a table that is published to downstream consumers.

    Its files are range-partitioned on `cluster_by`, so queries for a few months can skip the other files.
    """
    return lambda compute: Table(area, compute, is_mart=True, cluster_by=cluster_by)


def step(area: str) -> Callable[[Callable], Table]:
    """Declare an intermediate table, materialized only when requested or read by another table or a report."""
    return lambda compute: Table(area, compute, is_mart=False)


class Warehouse:
    """The warehouse as of reporting time `now`, a wall-clock time in the sources' time zone."""

    def __init__(
        self, inputs: Tables, raw: Tables, now: datetime, policy: Policy | None = None
    ):
        self.input = cache(inputs.read)
        self.raw = raw
        self.now = now
        self.as_of = now.date()
        self.policy = policy or Policy()
        self._provided: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        now: datetime = REPORTING_TIME,
        **options: Any
    ) -> Self:
        """Create a warehouse from a folder of input tables, reading raw tables from its landing archive."""
        return cls(
            InputTables(spark, data_dir),
            ArchivedTables(spark, data_dir),
            now,
            **options
        )

    def table(self, name: str) -> DataFrame:
        return self.provide(TABLES[name])

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several tables in one call, which lets a build materialize them concurrently."""
        return [self.table(name) for name in names]

    def provide(self, table: Table) -> DataFrame:
        """Return the table's memoized DataFrame. Called whenever a table attribute is accessed."""
        if table.name not in self._provided:
            self._provided[table.name] = table.compute(self)
        return self._provided[table.name]

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.input("lookups"))

    # Staging

    @step("staging")
    def stage_cash_receipts(self) -> DataFrame:
        return cash_receipts(self.raw.read("arcash"), self.lookups.site)

    @step("staging")
    def stage_customer_prices(self) -> DataFrame:
        return stage_table("stage_customer_prices", self.raw)

    # Master data

    @step("masters")
    def customer_master(self) -> DataFrame:
        return masters.customer_master(self.input("parties"), self.policy)

    @step("masters")
    def product_master(self) -> DataFrame:
        return masters.product_master(self.input("products"), self.policy)

    @step("masters")
    def customers_by_code(self) -> DataFrame:
        return masters.customers_by_code(self.customer_master)

    @step("masters")
    def products_by_code(self) -> DataFrame:
        return masters.products_by_code(self.product_master)

    # Sales

    @cached_property
    def sales_scope(self) -> lines.SalesScope:
        return lines.SalesScope(
            self.input("trade_lines"),
            self.input("parties"),
            self.product_master,
            self.lookups,
        )

    def live_order_lines(self, headers_df: DataFrame) -> DataFrame:
        """Return the valued lines of the orders in `headers_df`, excluding cancelled and closed lines."""
        order_lines_df, months_df = run_concurrently(
            headers_df.sparkSession,
            lambda: self.sales_scope.order_lines(headers_df),
            lambda: lines.get_fiscal_months(headers_df, self.lookups),
        )
        return lines.live_order_lines(
            order_lines_df,
            months_df,
            self.input("stock_records"),
            self.lookups,
            self.policy,
        )

    def new_order_lines(self, headers_df: DataFrame) -> DataFrame:
        """Return the open lines of the orders in `headers_df` that were created in the last 24 hours."""
        return lines.filter_recent_orders(
            lines.open_order_lines(self.live_order_lines(headers_df)), self.now
        )

    @mart("sales")
    def invoiced_lines(self) -> DataFrame:
        invoice_lines_df = self.sales_scope.invoice_lines(self.input("doc_headers"))
        return lines.invoiced_lines(invoice_lines_df, self.lookups, self.policy)

    @mart("sales")
    def open_order_lines(self) -> DataFrame:
        return lines.open_order_lines(self.live_order_lines(self.input("doc_headers")))

    @mart("sales", cluster_by="year_period")
    def sales_and_orders(self) -> DataFrame:
        open_orders_df, invoiced_df = self.tables("open_order_lines", "invoiced_lines")
        return facts.sales_and_orders(
            invoiced_df, open_orders_df, self.lookups, self.as_of
        )

    @mart("sales", cluster_by="year_period")
    def constant_currency(self) -> DataFrame:
        return facts.constant_currency(self.sales_and_orders, self.lookups, self.policy)

    @mart("sales")
    def monthly_budget(self) -> DataFrame:
        return budget.monthly_budget(self.input("budget_lines"), self.policy)

    @step("sales")
    def budget_code_suggestions(self) -> DataFrame:
        budget_df, *master_dfs = self.tables(
            "monthly_budget", "customers_by_code", "products_by_code"
        )
        unmatched_df = budget.budget_orphans(budget_df, *master_dfs, self.as_of)
        return budget.suggest_codes(
            unmatched_df,
            masters.masters_by_code(*master_dfs),
            self.policy.max_typing_errors,
        )

    @step("sales")
    def backlog_lines(self) -> DataFrame:
        input_dfs = self.tables(
            "sales_and_orders",
            "monthly_budget",
            "customers_by_code",
            "products_by_code",
        )
        return backlog.backlog_lines(*input_dfs, self.as_of)

    @mart("sales")
    def backlog(self) -> DataFrame:
        return backlog.backlog(self.backlog_lines)

    @mart("sales")
    def group_scorecard(self) -> DataFrame:
        return scorecards.group_scorecard(self.sales_and_orders, self.as_of)

    @mart("sales")
    def customer_product_scorecard(self) -> DataFrame:
        return scorecards.customer_product_scorecard(
            self.sales_and_orders, self.input("unified_products"), self.as_of
        )

    @mart("sales")
    def new_orders(self) -> DataFrame:
        return lines.filter_recent_orders(self.open_order_lines, self.now)

    @mart("sales")
    def order_audit(self) -> DataFrame:
        return lines.order_audit(
            self.live_order_lines(self.input("doc_headers")), self.as_of
        )

    @mart("sales")
    def price_book(self) -> DataFrame:
        return prices.price_book(
            self.stage_customer_prices,
            self.customer_master,
            self.product_master,
            self.lookups,
            self.as_of,
            self.policy,
        )

    @step("sales")
    def contract_price_check(self) -> DataFrame:
        return prices.contract_price_check(
            *self.tables("invoiced_lines", "stage_customer_prices"), self.lookups
        )

    @step("sales")
    def price_coverage(self) -> DataFrame:
        return prices.price_coverage(self.stage_customer_prices, self.lookups)

    @step("sales")
    def order_field_history(self) -> DataFrame:
        return order_history.field_history(stage_table("stage_order_changes", self.raw))

    # Finance: consolidation cube

    @step("finance")
    def hierarchy_paths(self) -> DataFrame:
        return trees.hierarchy_paths(self.input("hierarchy_edges"))

    @mart("finance")
    def account_dimension(self) -> DataFrame:
        return trees.account_dimension(self.hierarchy_paths)

    @mart("finance")
    def entity_dimension(self) -> DataFrame:
        return trees.entity_dimension(self.hierarchy_paths)

    @mart("finance")
    def entity_segments(self) -> DataFrame:
        return trees.entity_segments(self.hierarchy_paths, self.policy.segment_view)

    @cached_property
    def statement_accounts(self) -> DataFrame:
        return statements.statement_accounts(self.account_dimension)

    @mart("finance")
    def cube_facts_usd(self) -> DataFrame:
        return statements.convert_facts_to_usd(self.input("cube_facts"), self.lookups)

    @mart("finance")
    def balance_sheet(self) -> DataFrame:
        return statements.balance_sheet(self.cube_facts_usd, self.statement_accounts)

    @mart("finance", cluster_by="time_period")
    def income_detail(self) -> DataFrame:
        return statements.income_detail(self.cube_facts_usd, self.statement_accounts)

    @mart("finance", cluster_by="period_key")
    def income_statement(self) -> DataFrame:
        return statements.income_statement(self.income_detail)

    # Finance: ledger, aging and discounts

    @step("finance")
    def ledger_accounts(self) -> DataFrame:
        return accounts.ledger_accounts(self.lookups, self.policy)

    @cached_property
    def journals(self) -> DataFrame:
        return counterparties.journals(self.input("doc_headers"))

    def postings_from(
        self, first_period: int, journal_lines_df: DataFrame
    ) -> DataFrame:
        """Return journal lines valued in USD, for tables that need a different subset than the general ledger mart."""
        return postings.build_usd_postings(
            journal_lines_df,
            self.journals,
            self.ledger_accounts,
            self.lookups,
            first_period,
            self.policy,
        )

    def ledger_from(self, first_period: int) -> DataFrame:
        """Return the general ledger from `first_period` onward."""
        return postings.general_ledger(
            self.input("journal_lines"),
            self.journals,
            counterparties.resolve_journal_parties(
                self.input("doc_headers"), self.input("parties")
            ),
            self.ledger_accounts,
            self.lookups,
            first_period,
            self.policy,
        )

    @mart("finance", cluster_by="posting_period")
    def general_ledger(self) -> DataFrame:
        return self.ledger_from(period_at(self.as_of, -LEDGER_MONTHS))

    @mart("finance")
    def open_receivables(self) -> DataFrame:
        return open_items.open_receivables(
            self.input("doc_headers"),
            self.input("parties"),
            self.lookups,
            self.as_of,
            self.policy,
        )

    @mart("finance")
    def open_payables(self) -> DataFrame:
        return open_items.open_payables(
            self.input("doc_headers"),
            self.input("parties"),
            self.lookups,
            self.as_of,
            self.policy,
        )

    @mart("finance")
    def payment_discounts(self) -> DataFrame:
        return discounts.payment_discounts(
            self.stage_cash_receipts, self.input("parties"), self.lookups
        )

    # Supply chain

    @mart("supply_chain")
    def inventory_valuation(self) -> DataFrame:
        return stock.inventory_valuation(
            self.input("stock_records"),
            self.product_master,
            self.input("parties"),
            self.lookups,
            self.as_of,
            self.policy,
        )

    @step("supply_chain")
    def inventory_velocity(self) -> DataFrame:
        return stock.inventory_velocity(
            self.inventory_valuation, self.sales_and_orders, self.as_of
        )

    @mart("supply_chain")
    def inventory_movement(self) -> DataFrame:
        return movement.inventory_movement(
            self.input("stock_records"), self.product_master, self.lookups, self.as_of
        )

    @step("supply_chain")
    def fifo_stock_matching(self) -> DataFrame:
        return fifo.fifo_stock_matching(self.input("stock_records"), self.lookups)

    # Production

    @cached_property
    def production_postings(self) -> DataFrame:
        journal_lines_df = spend.filter_production_lines(
            self.input("journal_lines"), self.ledger_accounts, self.lookups
        )
        return self.postings_from(
            windows.get_first_period(self.as_of), journal_lines_df
        )

    @step("production")
    def absorption_by_journal(self) -> DataFrame:
        return output.absorption_by_journal(self.production_postings, self.lookups)

    @mart("production")
    def production_volume_cost(self) -> DataFrame:
        return output.production_volume_cost(
            self.input("stock_records"),
            self.product_master,
            self.absorption_by_journal,
            self.lookups,
            self.as_of,
        )

    @mart("production")
    def production_opex(self) -> DataFrame:
        return spend.production_opex(self.production_postings, self.lookups, self.as_of)

    @step("production")
    def variance_allocation(self) -> DataFrame:
        return variances.variance_allocation(
            self.production_postings, self.input("stock_records"), self.lookups
        )

    # Workforce

    @step("workforce")
    def international_employees(self) -> DataFrame:
        return stage_table("international_employees", self.raw)

    @step("workforce")
    def domestic_employees(self) -> DataFrame:
        return employees.domestic_employees(self.input("employments"), self.lookups)

    @mart("workforce")
    def employee_dimension(self) -> DataFrame:
        return employees.employee_dimension(
            self.input("employments"), self.international_employees, self.lookups
        )

    @step("workforce")
    def payroll_facts(self) -> DataFrame:
        return register.build_register_facts(
            self.input("payroll_records"), self.input("employments"), self.as_of
        )

    @step("workforce")
    def accrued_pay(self) -> DataFrame:
        return payroll.payroll_facts(
            self.input("employments"), self.as_of, self.policy.pay_plans
        )


TABLES = {
    name: table for name, table in vars(Warehouse).items() if isinstance(table, Table)
}
MARTS = [name for name, table in TABLES.items() if table.is_mart]
