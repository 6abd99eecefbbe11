"""Built-in queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that write tables use a scratch store under ``spark.checkpoint.dir``. To persist results in your
own store, call the jobs in ``magnetide.plans`` and ``magnetide.streaming``, or use the CLI.
"""
