"""Model parameters.

Every constant of the scoring model lives here as a frozen dataclass, so a
caller can pass a different profile without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AltmanModel:
    """Altman (1968) Z-score for public manufacturers.

    Coefficients of X1..X5, in order: working capital, retained earnings and
    EBIT over total assets, market cap over total liabilities, revenue over
    total assets. A score above ``safe`` is Safe, above ``distress`` Grey,
    anything else Distress.
    """

    x1: float = 1.2
    x2: float = 1.4
    x3: float = 3.3
    x4: float = 0.6
    x5: float = 1.0
    safe: float = 2.99
    distress: float = 1.81
    # A year-over-year move larger than this in either direction is a trend.
    trend_threshold: float = 0.1


@dataclass(frozen=True)
class CompositeProfile:
    """Pillar weights of the composite score.

    ``debt_weight`` multiplies the inverted debt-to-equity term inside the
    efficiency pillar. The coded profile applies it at 1.0 and weighs
    profitability at 0.35; the documented profile uses 0.4 and 0.25.
    """

    name: str
    altman: float
    profitability: float
    liquidity: float
    efficiency: float
    debt_weight: float
    turnover_weight: float = 0.6
    # Logistic map from composite score to distress probability.
    logistic_k: float = 0.1
    logistic_midpoint: float = 50.0


AS_CODED = CompositeProfile("as_coded", 0.40, 0.35, 0.20, 0.15, 1.0)
DOCUMENTED = CompositeProfile("documented", 0.40, 0.25, 0.20, 0.15, 0.4)


@dataclass(frozen=True)
class RiskBands:
    """Distress probability (percent) at or above which a band starts."""

    high: float = 70.0
    moderate: float = 40.0


@dataclass(frozen=True)
class StressConfig:
    """Monte Carlo settings: draws per company and scenario, and the seed."""

    draws: int = 10_000
    seed: int = 42
    # Linearly interpolated percentiles reported per company and scenario.
    quantiles: tuple = (0.5, 0.05, 0.01)
    histogram_bins: int = 50
    range_padding: float = 0.05


@dataclass(frozen=True)
class CoreLabel:
    statement: str
    line_item: str
    column: str


# The twelve vendor labels the load reads, each from its own statement, in
# base-table column order. Labels match exactly: case and spaces count.
CORE_LABELS: tuple = (
    CoreLabel("income", "Total Revenue", "revenue"),
    CoreLabel("income", "Gross Profit", "gross_profit"),
    CoreLabel("income", "EBIT", "ebit"),
    CoreLabel("income", "Net Income", "net_income"),
    CoreLabel("balance", "Total Assets", "total_assets"),
    CoreLabel("balance", "Current Assets", "current_assets"),
    CoreLabel("balance", "Current Liabilities", "current_liabilities"),
    CoreLabel("balance", "Total Liabilities Net Minority Interest", "total_liabilities"),
    CoreLabel("balance", "Retained Earnings", "retained_earnings"),
    CoreLabel("balance", "Stockholders Equity", "shareholders_equity"),
    CoreLabel("cash_flow", "Operating Cash Flow", "operating_cash_flow"),
    CoreLabel("cash_flow", "Capital Expenditure", "capital_expenditure"),
)


@dataclass(frozen=True)
class EventWindow:
    """A company-year is labelled when an event falls this many calendar years later."""

    first: int = 1
    last: int = 2


DEFAULT_ALTMAN = AltmanModel()
# Altman's version for companies that do not manufacture: no asset turnover,
# and X4 takes the book value of equity in place of the market's.
GENERAL_ALTMAN = AltmanModel(x1=6.56, x2=3.26, x3=6.72, x4=1.05, x5=0.0, safe=2.60, distress=1.10)
MANUFACTURING_SECTORS = ("Industrials", "Materials", "Consumer Discretionary")
DEFAULT_BANDS = RiskBands()
DEFAULT_STRESS = StressConfig()
DEFAULT_EVENT_WINDOW = EventWindow()
