"""vaxpanel: country-year panel analytics for immunization financing on Spark.

The package lands paged API extracts, parses a macroeconomic outlook release,
derives fiscal and vaccine-financing indicators and publishes chart series
averaged by region, income group and country.  Every job is a lazy Spark
DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["schemas", "session"]
