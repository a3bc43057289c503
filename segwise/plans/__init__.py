"""Named jobs: each binds a data folder's tables to the operators and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, ...)`` with keyword
parameters for the dashboard's ranges and limits.  Jobs that write (snapshots,
the result log, the campaign table) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
