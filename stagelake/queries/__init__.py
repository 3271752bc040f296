"""Job entry points with the signature ``(spark, tables)``, where ``tables`` is a folder of Parquet input tables.

Queries that write data use a fresh scratch lake, so they are isolated from each other and never modify their
input. To persist a job's output, call the job in ``plans`` or ``streaming`` with your own paths.
"""
