"""Data sources and sinks: tables, topics, and a parser for each input format."""
