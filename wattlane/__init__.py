"""wattlane: Spark DataFrame operators for cleaning, profiling, featurizing and
forecasting keyed hourly time series such as building meter readings and the
weather around them.

Operators are plain functions from DataFrames to a DataFrame. Keys, columns and
thresholds are arguments; the defaults in :mod:`wattlane.presets` describe the
hourly building-energy data set the library was built for.
"""

__version__ = "0.1.0"
