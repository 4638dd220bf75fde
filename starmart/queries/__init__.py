"""Job entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` contains an exported dataset.

Jobs that write use a new scratch folder and return the output read back from it; the dataset is never modified.
Where a result can be expressed in plain SQL, a ``..._SQL`` constant next to the function holds the equivalent
DuckDB query. The tests compare the two results.
"""
