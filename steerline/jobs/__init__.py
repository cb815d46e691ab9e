"""Entry points that run on an archive directory: ``job(spark, data_dir) -> DataFrame``.

Jobs that write data take an output directory, ``out``, which defaults to a new directory
under ``spark.checkpoint.dir``. Streaming jobs replay the archive in arrival order, stopping
and resuming between batches, and return the persisted output.
"""
