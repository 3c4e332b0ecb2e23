"""Job entry points: one function per job, connecting input tables to operators and output tables.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write a
table take its path as ``target``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a result can be expressed in SQL, the equivalent query is kept alongside the job.
"""
