"""Reports and jobs over a landing zone described by its tables.

Every function here takes ``(spark, root)``, where ``root`` is a directory
holding the landing tables as parquet (``landing_files``, ``file_lines``,
``zip_archives``, ``run_requests``, ``output_partitions``), and returns a
DataFrame whose work grows with those tables.
"""
