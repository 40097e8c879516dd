"""One function per named query, ``f(spark, tables_dir) -> DataFrame``, with reference SQL beside it."""
