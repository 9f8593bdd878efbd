"""Structured Streaming jobs of the listing feed: windowed statistics to a
search index and the console, archiving, tailing, upserts, alerts and the
runtime that gives each query its own checkpoint."""
