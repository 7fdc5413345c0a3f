"""Sales analytics on Spark.

Normalizes a tab-separated sales export with list-valued fields into six
related tables, checks their integrity, stores them as Parquet and answers
sales reports, data-quality checks and ad-hoc SQL over them.  Every step is a
DataFrame transformation that Spark plans, partitions and runs.
"""

from tallyspark.model import SalesTables

__all__ = ["SalesTables"]
