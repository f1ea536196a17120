"""Streaming jobs that update tables with exactly-once semantics and accept arbitrarily late data.

A job's ``writer`` takes streaming DataFrames and returns an unstarted ``DataStreamWriter``, so the
caller chooses the source, trigger and checkpoint. Its ``read`` returns the current table contents.
No job uses a watermark, because late rows must not be dropped. Each job keeps its state in the
state store or in a dedicated table.
"""
