"""Weather bands used by the utilization reports.

The first matching rule wins; whatever no rule takes (NULL, NaN, out of
range) lands in the last band. Spark orders NaN above every number, so NaN
fails every bounded rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature band labels, coldest first (degree sign U+00B0).
TEMP_COLD = "Cold (< 10°C)"
TEMP_MILD = "Mild (10-20°C)"
TEMP_WARM = "Warm (20-30°C)"
TEMP_HOT = "Hot (> 30°C)"

# Rainfall band labels, driest first.
RAIN_NONE = "No Rain"
RAIN_LIGHT = "Light Rain (0-2.5mm)"
RAIN_MODERATE = "Moderate Rain (2.5-7.6mm)"
RAIN_HEAVY = "Heavy Rain (>7.6mm)"


def temperature_band(t: Column) -> Column:
    """< 10 Cold; [10, 20] Mild; (20, 30] Warm; anything else Hot."""
    return (F.when(t < 10, F.lit(TEMP_COLD))
            .when((t >= 10) & (t <= 20), F.lit(TEMP_MILD))
            .when((t > 20) & (t <= 30), F.lit(TEMP_WARM))
            .otherwise(F.lit(TEMP_HOT)))


def precipitation_band(p: Column) -> Column:
    """0 No Rain; (0, 2.5] Light; (2.5, 7.6] Moderate; anything else Heavy."""
    return (F.when(p == 0, F.lit(RAIN_NONE))
            .when((p > 0) & (p <= 2.5), F.lit(RAIN_LIGHT))
            .when((p > 2.5) & (p <= 7.6), F.lit(RAIN_MODERATE))
            .otherwise(F.lit(RAIN_HEAVY)))
