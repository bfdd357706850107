"""shelfcheck: retail analytics and data-quality jobs written for Spark.

The library loads landed CSV drops into typed retail tables, runs declarative
data-quality checks over them (row counts, missing values, duplicates,
formats, references, freshness and failed-row queries), keeps the failing
rows, builds product-popularity and store-sales marts, publishes the marts
only when an audit passes, and flattens the metadata a hosted quality service
exports into append-only report tables whose columns grow over time.

Every job is expressed with DataFrame and SQL operations so that Catalyst
plans it and the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
