"""shelfwise: retail catalogue, sales and stock analytics as Spark DataFrame jobs.

Every public job takes a SparkSession and a table source (a directory of
Parquet tables, or a mapping of table name to DataFrame) and returns a lazy
DataFrame.  Nothing collects data rows to the Spark driver.
"""

from shelfwise.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
