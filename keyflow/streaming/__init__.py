"""Structured Streaming forms of the jobs: keyed state, watermarked windows and exactly-once sinks."""
