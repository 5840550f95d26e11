"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation.

Operators take and return DataFrames. Text operators read ``doc_id`` and ``text`` and handle edge
cases as documented in :mod:`ranlens.llm.corpus`. Spark handles partitioning and shuffling; within
each task, NumPy processes Arrow batches of bounded size.
"""
