"""crashlens: road-collision analytics on Spark.

Every question is a plain function from DataFrames to a lazy DataFrame. Nothing here
creates a session or collects rows; callers pass the session and the input locations.

Subpackages:
    sources    -- reading the crash tables (Parquet or headered CSV) and checking columns
    functions  -- column builders: count text, codes, free-text normalisation
    operators  -- reusable relational building blocks (latest version, weighted pair counts,
                  rankings, graph components, heavy-hitter sketch)
    plans      -- the questions themselves, grouped by subject
    streaming  -- incremental jobs over crash reports as they arrive
"""

__version__ = "0.1.0"
