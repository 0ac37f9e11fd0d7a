"""clickpath: Spark jobs for user-behaviour exports.

The package reads tracker exports (tab-separated event, event-attribute and
user-property lines), resolves encrypted business user ids, publishes enriched
events as paged JSON envelopes, keeps running counts over message streams,
answers range queries on key-ordered tables and labels verified users from
declarative attribute definitions.  Every job is a DataFrame plan that runs on
the executors; nothing but small metadata reaches the Spark driver.

Layout:

* ``functions``  column expressions (line splitting, AES, strict times, JSON
  messages, row keys)
* ``sources``    readers and writers (line tables, messages, key-ordered tables,
  message sinks, the shared work folder)
* ``operators``  table-level operators built from those expressions
* ``streaming``  Structured Streaming jobs over message and event streams
* ``llm``        preparation of text corpora for language-model training
* ``plans``      the end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
