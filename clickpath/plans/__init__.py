"""End-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``.

``events``, ``identity``, ``export``, ``stores`` and ``messages`` group the jobs
by the tables they read; the expected-result SQL of a job sits beside it.
"""
