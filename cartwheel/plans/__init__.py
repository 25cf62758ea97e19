"""Jobs: each reads the warehouse tables under one folder and returns the
result as a DataFrame, ``job(spark, warehouse)``.

Modules that hold jobs also hold, as ``*_SQL`` constants, reference SQL over
the same tables (written for DuckDB) that states what each job returns; the
test suite checks every job against it.
"""
