"""fleetlens: fleet driving-safety analytics on Spark.

The package turns per-vehicle speed and RPM readings into cleaned readings,
derived acceleration, unsafe-driving flags, daily and per-vehicle rollups,
0-100 safety scores, risk and driving-pattern clusters, and report tables.

Every operator is a ``DataFrame -> DataFrame`` function (compose them with
``DataFrame.transform``); nothing collects a table to the driver.
"""

from fleetlens.config import SafetyConfig, DEFAULT_CONFIG

__all__ = ["SafetyConfig", "DEFAULT_CONFIG"]
