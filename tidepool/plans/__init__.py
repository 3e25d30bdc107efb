"""Jobs over the landed feeds. Each public job takes ``(spark, data_dir)``.

``data_dir`` is the folder holding the feeds as ``<feed>.parquet``.
"""
