"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents and the job
``(spark, tables_dir) -> DataFrame`` that applies it to the whole table.
Nothing outside this subpackage imports it.
"""
