"""Named end-to-end queries.

Each query is a function ``(spark, root) -> DataFrame`` over a folder
``root`` of Parquet tables (feed captures, the stored summary and the
streaming progress log), built from the operators.
"""
