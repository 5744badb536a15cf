"""Predefined queries over a folder of Parquet tables.

Each query is a function of ``(spark, sf_dir)``, where ``sf_dir`` is that folder. Queries that
write intermediate data use a new scratch folder; use :mod:`threadlens.plans` to control the output
location. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
