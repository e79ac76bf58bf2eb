"""Checked, analysis-ready tables from paged feeds of bioactivity measurements, on Spark.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
feed transports), ``operators`` (DataFrame to DataFrame steps), ``plans``
(jobs over a folder of tables) and ``streaming`` (incremental jobs).
"""
