"""End-to-end jobs over a folder of delivered tables.

Every public function here takes ``(spark, tables_dir)`` and returns the
job's result as a DataFrame. Jobs that store results write them under the
shared work area of the session (``spark.checkpoint.dir``) and return what
they stored, read back.
"""
