"""Structured Streaming jobs: micro-batch sinks, maintained aggregates and
the run loop."""
