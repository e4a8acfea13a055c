"""Preparation of text corpora for language-model training.

Each module holds one operator of the general form ``DataFrame -> DataFrame``
and a thin job ``(spark, tables_root) -> DataFrame`` that applies it to the
corpus tables.  Nothing outside this package imports it.
"""
