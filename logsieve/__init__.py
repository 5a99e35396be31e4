"""logsieve: cleaning and ranking of user-interaction logs on Apache Spark.

Raw logs (CSV text or already-split rows) are staged as typed Parquet,
cleaned (lenient time parsing, median imputation, incomplete-row removal,
value corrections, Tukey outlier fences) and reported as each user's most
frequent actions per source and device type. Everything is expressed with
Spark DataFrames so it scales out with the cluster.
"""

__version__ = "0.1.0"
