"""Operators that prepare text corpora for language-model training, each as Spark jobs.

Every operator takes a DataFrame and the names of the columns it works on, reads no other
column, and returns rows keyed by the caller's id column.
"""
