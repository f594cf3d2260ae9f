"""Definitions of the 17 lakehouse tables and the jobs that load them.

`cleansing`, `star` and `checks` are pure DataFrame transformations. `bronze`, `silver` and `gold` write
their results, `nightly` orchestrates those layers, and `stock` collects table statistics. `late_data`
backfills late-arriving rows that a watermark misses, and `rebuild` recreates the tables from a feed archive.
"""
