"""logrank: access-log analytics on Spark.

Reads web access logs from rotated log files or a message topic, parses them
into timestamped events, counts requests per URL over tumbling and sliding
event-time windows, and ranks the top URLs of every window, as batch jobs and
as Structured Streaming jobs with watermarks and checkpoints.

Packages:

* ``logrank.functions``: column expressions (parsing, time, reports).
* ``logrank.operators``: DataFrame-to-DataFrame building blocks.
* ``logrank.sources``: readers and writers (tables, text logs, topic, index).
* ``logrank.streaming``: streaming counts, ranking and resumable jobs.
* ``logrank.plans``: the end-to-end jobs, as functions of a data set folder.
"""

__version__ = "0.1.0"
