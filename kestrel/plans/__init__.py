"""Named analytics jobs. Each job is a function ``(spark, root) -> DataFrame`` where
``root`` is the folder holding the tables as ``<name>.parquet``; where a job's result can
be stated in SQL, the SQL sits beside it as a module constant named for what it computes.
"""
