"""Incremental table updates from streams.

Users can publish historical date ranges at any time, so these streams have no watermark and never
drop late data. Each micro-batch is written with a label, making replays after a crash idempotent.
"""
