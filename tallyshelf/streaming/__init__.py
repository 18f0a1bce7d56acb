"""Structured Streaming jobs for the order feed and inventory polls."""
