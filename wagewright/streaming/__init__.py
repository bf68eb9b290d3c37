"""Structured Streaming jobs over the feed of incoming postings."""
