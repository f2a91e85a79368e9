"""Structured Streaming: watermarked window counts, per-window ranking and
resumable, exactly-once jobs."""
