"""civicstat: municipal open-data statistics as Spark DataFrame jobs.

The package loads portal listings and fetched CSV files into audited
all-string tables, computes monthly and yearly series from them without
double counting stored totals, splits and searches documents, and fills in
table and column descriptions. Every job is a DataFrame transformation that
Spark plans, partitions and shuffles.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
