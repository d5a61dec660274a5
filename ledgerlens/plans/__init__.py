"""Jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame: the
result that a data team publishes or inspects.  Jobs whose purpose includes a
write (the attributed table, the summary, the published outputs) write under
the session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""
