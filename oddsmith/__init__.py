"""oddsmith: sports-odds analytics on Apache Spark.

Turns historical odds and results into hit rates and expected values, rates
baseball team strength from form and box scores, forecasts match outcomes,
issues recommended picks against purchased quotas, settles picks as results
arrive, and normalises team and league names. Every job is a DataFrame plan
over Parquet tables; nothing is collected to the driver.
"""

__version__ = "0.1.0"
