"""Music-listening analytics on Spark: chart rankings, daily chart snapshots and listening streams.

Sub-packages:

- `sources`: readers and writers (landed tables, CSV exports, chart documents, result store).
- `functions`: column expressions (numeric text, event time, JSON members).
- `operators`: DataFrame -> DataFrame building blocks.
- `plans`: whole jobs over a folder of landed tables.
- `streaming`: Structured Streaming jobs over the listen topic.
"""

__version__ = "0.1.0"
