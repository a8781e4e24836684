"""Coverbook: a motor-insurance policy warehouse on Spark.

Ingests, cleanses and merges raw policy extracts from two feeds into a policy fact table with
customers, renewals and tenure, and reports on every stage.
"""

__version__ = "0.1.0"
