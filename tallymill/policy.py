"""Business rule configuration: per-source settings, budget rates, account layouts and report order.

Long, manually maintained lists belong in the `lookups` table. The settings here change about once a
year. To override them, pass a custom `Policy` to `Warehouse`, either built in code or loaded from a file.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Literal, Self

USD = "USD"
CATCH_ALL = "NEW BUSINESS"


@dataclass(frozen=True)
class CustomField:
    """Location of a value in an ERP screen's custom fields. The slot varies by source."""

    program: str
    slots: Mapping[str, int]
    other_sources_slot: int | None = None
    program_in_any_case: bool = False


@dataclass(frozen=True)
class PayrollPlan:
    """A payroll deduction or employer-paid benefit, expressed as a fraction of base pay."""

    code: str
    fact_type: Literal["DEDUCTION", "BENEFIT"]
    rate: float
    full_time_only: bool = False


def _dict_field(defaults: Mapping[str, Any]) -> Any:
    return field(default_factory=lambda: dict(defaults))


@dataclass(frozen=True)
class Policy:
    """Business rules shared by marts and reports."""

    # ERP source databases in report order, and their aliases in the budget.
    sources: tuple[str, ...] = ("US", "CN", "HK", "EU", "CL")
    source_aliases: Mapping[str, str] = _dict_field({"USA": "US", "HONG KONG": "HK"})

    customer_segment: CustomField = CustomField(
        "Custfmnt", {"US": 3}, other_sources_slot=1
    )
    product_segment: CustomField = CustomField(
        "prodfmnt", {"US": 10, "EU": 10, "CN": 4, "HK": 4}, program_in_any_case=True
    )
    # Placeholder for budgeted growth that is not yet assigned to a real customer.
    placeholder_customer: Mapping[str, str] = _dict_field(
        {
            "source_database": "CN",
            "cust_code": "99999",
            "cust_name": "Budget Placeholder",
            "cust_group": "PLANNED GROWTH",
            "cust_segment": "GROWTH",
        }
    )

    # Sources whose ledger currency is USD, and the subset whose invoices use direct quotes (USD per
    # currency unit). All other ERP exchange rates are in currency units per USD.
    dollar_sources: tuple[str, ...] = ("US", "HK")
    direct_quote_sources: tuple[str, ...] = ("US",)
    # Sources whose home-currency sales are restated and whose receivables are translated.
    translated_currencies: Mapping[str, str] = _dict_field({"EU": "EUR", "CN": "RMB"})
    payable_currencies: tuple[str, ...] = ("EUR", "RMB", "CLP")
    # Exchange rates fixed for the budget year, in currency units per USD.
    budget_rates: Mapping[str, float] = _dict_field(
        {"EUR": 0.8547, "RMB": 7.1429, "GBP": 0.7874}
    )

    standard_cost_sources: tuple[str, ...] = ("US", "EU")
    calendar_month_sources: tuple[str, ...] = ("CN", "HK")
    first_trade_year: int = 2008
    first_receivable_year: int = 2014

    # Widths of the four segments of an account number.
    account_layouts: Mapping[str, tuple[int, int, int, int]] = _dict_field(
        {
            "US": (2, 2, 4, 4),
            "CN": (2, 2, 5, 4),
            "HK": (2, 2, 5, 4),
            "EU": (2, 2, 8, 4),
            "CL": (2, 2, 4, 4),
        }
    )
    segment_view: str = "Segment"

    placeholder_facility: str = "TBD_WHS"
    watched_stock_class: str = "REWORK"
    # The plant-level process code, and the sources whose material is counted only at that level.
    site_process: str = "SITE"
    site_material_sources: tuple[str, ...] = ("US", "EU")

    # Maximum edit distance between a budget code and a suggested match from the master data.
    max_typing_errors: int = 1

    leading_segments: tuple[str, ...] = ("COATINGS",)
    region_sources: tuple[str, ...] = ("CN", "HK")

    pay_plans: tuple[PayrollPlan, ...] = ()

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a policy from a TOML file, using defaults for omitted fields. Unknown fields raise an error."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for name in settings.keys() & {"customer_segment", "product_segment"}:
            settings[name] = CustomField(**settings[name])
        settings["pay_plans"] = [
            PayrollPlan(**plan) for plan in settings.get("pay_plans", ())
        ]
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )
