"""The salary jobs, composed from the generic operators.

Each public function either transforms DataFrames (taking the clean table or
raw lines) or, with a name ending in `_from_tables`, reads the needed Parquet
tables from a folder and returns the result DataFrame.
"""
