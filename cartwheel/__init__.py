"""cartwheel: e-commerce activity analytics on Apache Spark.

Loads web logs, a product catalog and customer files (from Parquet tables,
landed CSV/JSON files or a message queue), conforms their keys, sets aside
malformed rows, builds one denormalized activity table and answers the
business questions asked of it: action mix, unique visitors, revenue by
product and category, total sales and top customers.

Everything is expressed with DataFrames so Catalyst can prune columns, push
filters into the scans and choose join strategies; streaming jobs use
Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
