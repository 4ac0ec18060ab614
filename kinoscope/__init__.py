"""kinoscope: catalog and audience analytics for an animated-title catalog, on Spark.

Layers:
  functions  - Column -> Column expressions (cleaning, parsing, labels)
  operators  - DataFrame -> DataFrame transforms (features, filters, summaries, stats)
  sources    - declared schemas and checked readers for the raw tables
  plans      - jobs that read a data folder and return result DataFrames
  streaming  - Structured Streaming jobs over the list-update feed
"""

__version__ = "0.1.0"
