"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, and:

- null text is treated as empty, and text of any length is processed without truncation;
- each input row produces one output row, so duplicate rows and null IDs are preserved;
- other columns are ignored, regardless of their names;
- empty input gives empty output with the usual schema.

Operators that use Python workers set `spark.sql.execution.arrow.maxBytesPerBatch` to 4 MB in the
caller's session, unless it is already set. Spark reads it at execution time, so it is not restored
afterwards. Set it explicitly, or use `spark.newSession()`, to run other queries with another limit.
"""
