"""Whole jobs and per-report entry points over a folder of named tables.

Each entry point takes ``(spark, root, **params)``, reads the tables it
needs from ``root`` and returns a lazy DataFrame.
"""
