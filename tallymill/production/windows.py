"""The 18 period windows used by the production tables."""

from datetime import date

from tallymill.functions.periods import PeriodWindows, calendar_windows
from tallymill.sources.tables import MONTHS

SPANS = ("month", "qtr", "ytd")
COMPARISON_COLUMNS = [f"{year}_{span}" for year in ("cy", "py") for span in SPANS]
MONTHLY_COLUMNS = [f"m{month:02}" for month in MONTHS]
# Report columns: comparison windows, year-over-year variances, then monthly windows.
COLUMNS_WITH_VARIANCES = [
    *COMPARISON_COLUMNS,
    *(f"cy_{span} - py_{span} AS var_{span}" for span in SPANS),
    *MONTHLY_COLUMNS,
]


def build_production_windows(as_of: date) -> PeriodWindows:
    """Build month, quarter and YTD windows for the current and prior year, plus one per current-year month."""
    comparison_windows = calendar_windows(as_of, "cy") | calendar_windows(
        as_of, "py", years_back=1
    )
    periods = (as_of.year * 100 + month for month in MONTHS)
    monthly_windows = {
        name: (period, period)
        for name, period in zip(MONTHLY_COLUMNS, periods, strict=True)
    }
    return {
        name: comparison_windows[name] for name in COMPARISON_COLUMNS
    } | monthly_windows


def get_first_period(as_of: date) -> int:
    """Return the earliest period covered by any window: January of the prior year."""
    return (as_of.year - 1) * 100 + 1
