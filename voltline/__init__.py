"""voltline: monthly vehicle-registration analytics on Spark.

The library loads publishers' landed files (wide CSV snapshots and monthly
workbooks) into one country-partitioned fact table and computes the fuel-mix,
growth, manufacturer and battery-electric adoption views over all countries
in one plan.  Every public function takes and returns DataFrames; the
``voltline.jobs`` module binds them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
