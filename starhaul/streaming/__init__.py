"""Structured Streaming jobs that update warehouse tables from incoming order lines and change events.

Each job takes a streaming DataFrame and a warehouse, and returns a writer; the caller sets the trigger.
No job uses a watermark, because corrections can arrive weeks late and late data must not be dropped.
"""
