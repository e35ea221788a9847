"""Ingest, validate, analyse and forecast daily stock prices with PySpark.

A *bar* is one symbol's open, high, low, close and volume on one trading day.

- `marketbars.functions`: column expressions.
- `marketbars.sources`: tables, topics and decoders for each input format.
- `marketbars.operators`: DataFrame transformations applied across all symbols.
- `marketbars.streaming`: components for streaming jobs that update tables incrementally.
- `marketbars.plans`: end-to-end jobs.
"""

__version__ = "0.1.0"
