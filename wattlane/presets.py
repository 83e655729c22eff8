"""Constants of the hourly building-energy data set.

Operators take these as default arguments; nothing else in the library
hard-codes them.
"""

from datetime import datetime

# Meter codes and their names.
METER_NAMES = {0: "electricity", 1: "chilledwater", 2: "steam", 3: "hotwater"}
METERS = (0, 1, 2, 3)

# The seven hourly weather measurements, in stored order.
WEATHER_MEASURES = ("air_temperature", "dew_temperature", "cloud_coverage",
                    "precip_depth_1_hr", "sea_level_pressure", "wind_direction",
                    "wind_speed")
# Measurements filled by interpolation of short gaps and a model for long gaps.
CONTINUOUS_MEASURES = ("air_temperature", "dew_temperature", "precip_depth_1_hr",
                       "sea_level_pressure", "wind_speed")
# Measurements filled by seasonal group means.
GROUP_FILLED_MEASURES = ("cloud_coverage", "wind_direction")

# History year origin for hour indexes.
HISTORY_ORIGIN = datetime(2016, 1, 1)
# The complete hourly weather grid, both ends included.
GRID_START = datetime(2015, 12, 31, 19)
GRID_END = datetime(2017, 3, 31, 23)
# First hour of the forecast period; weather before it belongs to the history.
FORECAST_START = datetime(2017, 1, 1)

# Zero-run rules: minimum run length in rows and the summer season in hour indexes.
ZERO_RUN_MIN_ROWS = 24
SUMMER_START = 3000
SUMMER_END = 7500
# Chilled-water winter shutdown anchors: a run holding both hours of the first
# pair and a run holding both hours of the second pair are exempt together.
WINTER_START_ANCHORS = (0, 500)
WINTER_END_ANCHORS = (8283, 8783)

# Site 0 electricity is unreliable before this time.
BAD_PERIOD_SITE = 0
BAD_PERIOD_METER = 0
BAD_PERIOD_CUTOFF = datetime(2016, 5, 21)
# Day-of-year (0-based) cut used when profiling correlations.
BAD_PERIOD_DOY = 140

# The one building whose steam meter spikes far above plausible readings.
SPIKE_BUILDING = 1099
SPIKE_METER = 2
SPIKE_THRESHOLD = 30000.0

# Sites that never report a measurement: the measurement is set to 0 there.
ABSENT_SENSOR_SITES = {
    "precip_depth_1_hr": (1, 5, 12),
    "cloud_coverage": (7, 11),
    "sea_level_pressure": (5,),
}
# Measurements shifted by one before the absent-sensor zeroing.
SHIFTED_MEASURES = ("cloud_coverage", "precip_depth_1_hr")

# Default construction year for buildings without one.
DEFAULT_YEAR_BUILT = 1969

# Published true readings: building known to be wrong, and the years kept.
BAD_ACTUALS_BUILDING = 245
ACTUAL_YEARS = (2017, 2018)

# Model families whose forecasts are blended, in blend order.
MODEL_NAMES = ("boosted_trees", "embedding_net", "sequence_net")
