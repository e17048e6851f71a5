"""Ready-made jobs over a folder of landed tables.

Each public function takes ``(spark, tables_dir)`` plus keyword parameters
with sensible defaults, reads the tables it needs with their declared
schemas and returns a lazy DataFrame.  Functions named ``write_*``/``land_*``
also persist their results.
"""
