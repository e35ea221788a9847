"""DataFrame transformations that process all symbols at once.

Most expect *bars*: at most one row per symbol and date, as produced by `bars.deduplicate_bars`.
The row count per symbol is then bounded by the number of calendar days, however often the symbol
is republished. This bound makes window functions and per-symbol models safe.
"""
