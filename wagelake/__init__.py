"""wagelake: Spark-native batch analytics for delivered salary survey files.

The library turns raw survey lines into a validated clean table, computes
published summaries (averages, extremes, top-k lists and many profiles),
publishes them to catalog tables all-or-nothing and renders an HTML report.
Everything runs as Spark DataFrame / SQL / Structured Streaming jobs.

Subpackages
-----------
functions   Column expressions (strict number parsing, HTML escaping, text checks).
operators   Schema-independent DataFrame transforms (clean, validate, reshape,
            summarise, rank, sketch, as-of join, fitting).
sources     Readers and writers: CSV with header binding, Parquet, JDBC, catalog.
plans       The salary jobs built from the operators, one function per result.
streaming   Structured Streaming versions of ingest, aggregates, de-duplication
            and upserts.
"""

__version__ = "0.1.0"
