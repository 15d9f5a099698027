"""Ready-made reports: one function of ``(spark, root)`` per report.

``root`` is a folder holding the tables as ``<name>.parquet``.  Report
parameters default to values derived from the data (see ``params``).
"""
