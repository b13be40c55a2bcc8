"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a configured ``DataStreamWriter``. The caller sets
the trigger and starts it, or passes it to :func:`tradebars.streaming.runner.run_available_now`.
"""
