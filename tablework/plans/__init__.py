"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` -- the folder holding ``<name>.parquet``
tables -- and returns a DataFrame.  Jobs that load tables write under the
shared folder named by ``spark.checkpoint.dir`` and return what they read back.
Where a job's result can be stated in SQL, the statement sits beside it as a
``*_SQL`` constant (plain SQL over views named like the tables).
"""
