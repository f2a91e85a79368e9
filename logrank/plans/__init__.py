"""End-to-end jobs as functions of ``(spark, folder)``: ``files`` (batch over
log files), ``topic`` (batch over the topic) and ``streams`` (streaming)."""
