"""riverbed: batch and streaming shop analytics on Spark DataFrames.

The package turns clickstream, change-capture and order topics into typed
tables, ordered-stream results (count windows, running totals, delimiter
segments), replicated wide-column cell tables and purchase-path reports.

Layout:
    sources/    reading tables, files, relational stores and message topics
    functions/  column expressions (tokenizers, strict parsing, row keys)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs that read a data folder and return a result
    streaming/  Structured Streaming forms with checkpointed state
"""

__all__ = ["session"]
