"""panelflow: incremental ELT for a numbered-record web API, built on Spark.

Records fetched from the API land as Parquet; the jobs here parse them into a
typed staging table, keep a deduplicated comic dimension and three insert-only
fact tables, publish a joined metrics mart and check the tables with fifteen
data tests.  Every job is a DataFrame plan, so it scales with the cluster.
"""

__version__ = "0.1.0"
