"""ridelens: ride-hailing trip analytics as composable Spark DataFrame operators.

The library ingests landed trip files, cleans and enriches trips, stores them
as city-partitioned Parquet, profiles their quality and computes the fixed
report set (revenue, demand, pricing, payments, drivers, vendors), in batch
or as streaming queries. Every operator is a function from DataFrame to
DataFrame built from Spark's own expressions, so the same code runs on a
laptop or a large cluster.
"""

__version__ = "0.1.0"
