"""The contact-centre jobs, one function per result table: f(spark, tables_folder) -> DataFrame."""
