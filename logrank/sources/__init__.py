"""Readers and writers: Parquet tables, text log folders, the broker topic,
the search index and upsert tables."""
