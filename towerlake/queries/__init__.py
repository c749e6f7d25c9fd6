"""Ready-to-run jobs and reports over a folder of archived tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The archive is read-only: queries
that publish data write to a new store under the session's shared work folder. Each module has a
companion ``<module>_sql.py`` with equivalent plain SQL that the tests use as a reference.
"""
