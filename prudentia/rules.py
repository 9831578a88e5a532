"""Regulatory constants kept as data: ladders, shocks, curves, limits and grades.

The values below are the ones the risk dashboards use. They are plain Python
so callers can pass their own instead; every operator takes them as
parameters with these as defaults.
"""

from __future__ import annotations

from decimal import Decimal

# Default settings used when the params table lacks a key or holds a
# non-numeric value: Level 2A and 2B haircuts, the LCR inflow cap, the
# ΔEVE-to-Tier1 breach ratio and the capital requirement ratio.
DEFAULT_SETTINGS: dict[str, Decimal] = {
    "haircut_level2a": Decimal("0.15"),
    "haircut_level2b": Decimal("0.5"),
    "lcr_inflow_cap": Decimal("0.75"),
    "eve_tier1_breach_ratio": Decimal("0.15"),
    "capital_requirement_ratio": Decimal("0.08"),
}

# High-quality liquid asset levels, exactly as stored.
HQLA_LEVELS = ("Level1", "Level2A", "Level2B")

# Largest share of all liquid assets that Level 2 together and Level 2B alone may have.
LEVEL2_CAP = 0.40
LEVEL2B_CAP = 0.15

# Liquidity ladder: (label, lowest day, highest day) with inclusive bounds.
# Overdue (negative) and unknown maturities fall in the last bucket.
MATURITY_LADDER = (
    ("0-7d", 0, 7),
    ("8-30d", 8, 30),
    ("31-90d", 31, 90),
    ("91-180d", 91, 180),
    ("181-365d", 181, 365),
)
MATURITY_LADDER_REST = ">1y"

# The buckets of flows due within 30 days.
LCR_HORIZON = ("0-7d", "8-30d")

# Repricing ladder: the same day ranges, but overdue flows reprice at once.
REPRICING_LADDER = (
    ("0-7d", None, 7),
    ("8-30d", 8, 30),
    ("31-90d", 31, 90),
    ("91-180d", 91, 180),
    ("181-365d", 181, 365),
)
REPRICING_LADDER_REST = ">1y"

# Yield-curve tenors placed on day ranges, as the rate-risk page draws them.
CURVE_LADDER = (
    ("0-1y", None, 7),
    ("1-3y", 8, 30),
    ("3-5y", 31, 90),
    ("5-10y", 91, 180),
)
CURVE_LADDER_REST = "10y+"

# The five tenors of the rate curves, shortest first.
TENORS = ("0-1y", "1-3y", "3-5y", "5-10y", "10y+")

# Standard supervisory rate shocks in basis points per tenor (0-1y ... 10y+).
STANDARD_SHOCKS: dict[str, tuple[int, int, int, int, int]] = {
    "Parallel Up": (200, 200, 200, 200, 200),
    "Parallel Down": (-200, -200, -200, -200, -200),
    "Steepener": (-50, 0, 100, 150, 200),
    "Flattener": (250, 200, 150, 100, 50),
    "Short Rate Up": (300, 200, 100, 0, 0),
    "Short Rate Down": (-300, -200, -100, 0, 0),
}

# The standard shocks plus the all-zero curve the rate page resets to.
CURVES_WITH_RESET: dict[str, tuple[int, int, int, int, int]] = {
    **STANDARD_SHOCKS,
    "Reset": (0, 0, 0, 0, 0),
}

# Base yield per tenor (0-1y ... 10y+), as fractions.
BASE_YIELD = (0.01, 0.0125, 0.015, 0.0175, 0.02)

# Longest days to maturity of each tenor but the last, for discounting.
TENOR_DAYS = (365, 1095, 1825, 3650)

# Tenor points between which positions are split, in days: 1, 3, 5, 10 and 30 years.
KEY_RATE_DAYS = (365, 1095, 1825, 3650, 10950)

# Parallel shock grids in basis points.
SENSITIVITY_GRID_BPS = tuple(range(-300, 301, 25))
SUMMARY_GRID_BPS = tuple(range(-300, 301, 100))

# Risk-weighted asset shock grid: 0 to 100% in steps of 5%, as exact fractions.
RWA_SHOCK_GRID = tuple(Decimal(i) / Decimal(100) for i in range(0, 101, 5))

# Stand-in liquid assets per scenario id for the daily coverage ratio; any
# other scenario, or none, uses the fallback.
DAILY_HQLA = {1: 8e7, 2: 6e7, 3: 7e7}
DAILY_HQLA_FALLBACK = 1e8
# The stand-in for all scenarios together.
POOLED_HQLA = 1e9
DAILY_INFLOW_CAP = Decimal("0.75")

# Basel III output floor: internal-model RWA compared with this share of
# standardised RWA.
OUTPUT_FLOOR = Decimal("0.725")

# Daily ratio minimums (fractions) watched by the limit monitor.
DAILY_LIMITS = (
    ("LCR", "lcr", 1.0),
    ("NSFR", "nsfr", 1.0),
    ("CET1", "cet1_ratio", 0.045),
    ("CET1 with buffer", "cet1_ratio", 0.07),
    ("Tier1", "tier1_ratio", 0.06),
)

# Traffic-light thresholds of the home-page scorecard: metric, green at or
# above, amber at or above.
KPI_GRADES = {
    "LCR": (1.0, 0.9),
    "NSFR": (1.0, 0.9),
    "CET1 Ratio": (0.07, 0.045),
    "Total Capital Ratio": (0.10, 0.08),
}
KPI_EVE_LIMIT = 0.15
KPI_EVE_SHOCK_BPS = 200
KPI_METRICS = ("LCR", "NSFR", "CET1 Ratio", "Total Capital Ratio", "Total PV01", "Delta EVE (+200bps)")

# Default stress setting: rate shock, retail and wholesale run-off, RWA rise.
STRESS_DEFAULTS = {
    "shock_bps": 200,
    "retail": Decimal("0.2"),
    "wholesale": Decimal("0.4"),
    "rwa_stress": Decimal("0.1"),
}

# Stress sweep grid.
STRESS_SWEEP_GRID = {
    "shock_bps": (-200, 200),
    "retail": (Decimal("0.1"), Decimal("0.2"), Decimal("0.3")),
    "wholesale": (Decimal("0.2"), Decimal("0.4")),
    "rwa_stress": (Decimal("0"), Decimal("0.1"), Decimal("0.2")),
}

# Labels of the fact tables' text columns, as the reports match them.
LABELS: dict[str, dict[str, tuple[str, ...]]] = {
    "cashflows": {
        "direction": ("inflow", "outflow"),
        "counterparty": ("retail", "wholesale", "interbank", "sovereign", "corporate"),
        "hqlatype": ("Level1", "Level2A", "Level2B", "None"),
        "product": ("loan", "deposit", "bond", "repo", "derivative", "credit_line", "covered_bond"),
        "bucket": ("7d", "30d", "90d", "180d", "1y", ">1y"),
    },
    "rwa": {
        "approach": ("STD", "IRB"),
        "asset_class": ("mortgage", "corporate", "sovereign", "retail", "bank", "equity", "specialised_lending"),
    },
    "irrbb": {"tenor_bucket": TENORS},
    "balance_sheet": {
        "item": ("CET1", "Tier1", "Total Capital", "Total Assets", "Total Liabilities", "AT1", "Tier2"),
    },
}
