"""Predefined queries over a folder of the standard tables, all called as ``query(spark, data_dir)``.

A query that runs a job writes the job's outputs to a new folder under ``spark.checkpoint.dir``; call
the job in ``riskloom.plans`` or ``riskloom.streaming`` to choose the folder yourself. Each module has
a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
