"""lakeline: a Spark-native ETL and reporting library for sales, customer and postal-lookup data.

Raw CSV, JSON and landed API payloads are read with declared schemas, tagged with lineage,
written as partitioned Parquet snapshots with a run log, registered in the Spark catalog and
answered through DataFrame reports or Spark SQL.  Every operator is a DataFrame transformation,
so Catalyst plans it and the cluster runs it; only scalars and metadata reach the driver.
"""

__version__ = "0.1.0"
