"""Training-data operators: cleaning, de-duplicating, mixing and tokenising text corpora.

Every operator takes and returns DataFrames; the ``*_job(spark, data_dir)``
functions apply one to the named tables of a folder. Nothing else in the
library depends on this subpackage.
"""
