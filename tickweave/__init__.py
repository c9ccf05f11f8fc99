"""tickweave: market-tick analytics on Spark.

Decodes archived message-log topics of trades and exchange rates, aggregates
them over event-time tumbling windows, joins the two feeds window by window
into converted prices, and audits the logs themselves (offsets, duplicates,
lateness, consumer lag). The same DataFrame operators serve batch backfills
and Structured Streaming jobs.

Layout:

- ``sources``    readers for archived topic logs, raw feed frames, Kafka.
- ``functions``  column expressions: lenient/strict JSON decoding, encoding.
- ``operators``  DataFrame -> DataFrame building blocks (windows, joins,
                 top-k, ordered-sequence scans, keyed-table merges).
- ``plans``      the batch jobs, each a function of ``(spark, base_dir)``.
- ``streaming``  the streaming jobs and their sources and sinks.
"""

__version__ = "0.1.0"
