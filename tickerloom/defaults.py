"""Default parameters shared by several jobs."""

import datetime

# Prices and headlines before this date are not collected.
START_DATE = datetime.date(2018, 1, 1)

# Fraction of the stock table's distinct dates assigned to the training period.
TRAIN_FRACTION = 0.85

# An article is relevant if its text contains any of these keywords as a substring.
FILTER_KEYWORDS = (
    "ai",
    "amd",
    "artificial intelligence",
    "chip",
    "cloud",
    "cooling",
    "data center",
    "datacenter",
    "deep learning",
    "electricity",
    "energy",
    "fab",
    "foundry",
    "gpu",
    "grid",
    "hyperscaler",
    "immersion",
    "infrastructure",
    "intel",
    "liquid cooling",
    "machine learning",
    "nvidia",
    "power",
    "rack",
    "semiconductor",
    "server",
    "supply chain",
    "tpu",
    "tsmc",
    "utilities",
    "utility",
)

# Keywords counted in reports, using whole-word matching.
REPORT_KEYWORDS = (
    "ai",
    "amd",
    "artificial intelligence",
    "chip",
    "cooling",
    "data center",
    "datacenter",
    "energy",
    "gpu",
    "grid",
    "infrastructure",
    "intel",
    "nvidia",
    "power",
    "semiconductor",
    "tsmc",
)

# Market-wide indicators.
MAIN_INDICATORS = ("Fear_Gauge", "Bond_Yield_10Y", "Chip_Fund", "Coin_Price")

# Lag periods for returns, in bars.
RETURN_LAGS = (1, 2, 3, 5, 10)
