"""Jobs of ``(spark, data_dir) -> DataFrame`` over the tables of a data folder.

Each job reads whole tables and returns a lazy DataFrame. Where a result can be
stated in plain SQL, the module also holds that statement as a constant named
for what it computes; the tests run it in DuckDB over the same Parquet files and
compare.
"""
