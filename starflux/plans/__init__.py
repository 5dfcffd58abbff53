"""Ready-made jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the stored tables (``{root}/{table}.parquet``).
Jobs that keep stores (summaries, curve store, detectors) place them in the
shared folder named by ``spark.checkpoint.dir``.
"""
