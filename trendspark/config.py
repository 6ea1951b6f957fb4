"""Default parameters of the analytics.

These values define the product's results: the accessibility weights and
factor ranges, the label cut-offs and the lifecycle thresholds.  They are
plain Python values; every operator takes them as keyword arguments and turns
them into literals, so Catalyst can fold them.
"""

from __future__ import annotations

# Accessibility factors with their weights, in summation order.  The order
# matters: the weighted sum is formed left to right from 0.0 in double
# precision, and a different order changes the last bit of some scores
# (for example 0.7999999999999999 instead of 0.8), which moves labels.
ACCESSIBILITY_WEIGHTS: dict[str, float] = {
    "wheelchair_friendly": 0.20,
    "adaptive_wearability": 0.25,
    "size_inclusive": 0.25,
    "sensory_friendly": 0.15,
    "price_accessibility": 0.15,
}

# Raw range (min, max) of every factor, used for min-max normalisation.
ACCESSIBILITY_RANGES: dict[str, tuple[int, int]] = {
    "wheelchair_friendly": (0, 1),
    "adaptive_wearability": (1, 5),
    "size_inclusive": (1, 5),
    "sensory_friendly": (0, 1),
    "price_accessibility": (1, 5),
}

FACTOR_COLUMNS: tuple[str, ...] = tuple(ACCESSIBILITY_WEIGHTS)

# Accessibility labels: lower bound of the unrounded score (inclusive), label.
ACCESSIBILITY_LABELS: tuple[tuple[float, str], ...] = (
    (0.80, "Highly Accessible"),
    (0.55, "Moderately Accessible"),
    (0.30, "Limited Accessibility"),
)
LOW_ACCESSIBILITY = "Low Accessibility"
NO_DATA = "NO_DATA"

# Detection rows show keywords without factor data with a neutral default.
DETECTION_DEFAULT_SCORE = 0.65
DETECTION_DEFAULT_LABEL = "Moderately Accessible"

# Burst detection defaults per method.
DEFAULT_THRESHOLDS: dict[str, float] = {"ratio": 2.0, "difference": 10.0}

# Lifecycle thresholds.
BURST_THRESHOLD = 2.0
DECLINE_THRESHOLD = -0.3
CYCLICAL_LOW = 0.7
CYCLICAL_HIGH = 1.3
FALLBACK_GROWTH = 1.5
FALLBACK_DECLINE = 0.7

# Detection request window: weeks -> window length in ticks, and the default.
WINDOW_BY_WEEKS: dict[int, int] = {4: 400, 8: 800, 12: 1500, 26: 3000, 52: 6000}
DEFAULT_WINDOW = 1500

# Time model of the event stream: one tick is one hour of 2025, first hour = 1.
TICKS_PER_DAY = 24
TICKS_PER_WEEK = 168
YEAR_END_TICK = 8760
HALF_YEAR_TICK = 4380

# Snapshot pipeline defaults.
SNAPSHOT_WINDOW = 1000
SNAPSHOT_INTERVAL = 100
SNAPSHOT_TOP_K = 5
