"""Structured Streaming jobs over trip and test-event topics: sources, the
broker-order lateness gate, window jobs and their sinks."""
