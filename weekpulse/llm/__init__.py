"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its query over a folder of tables.  Rows
travel through Spark; numpy and Arrow work on the batches inside a task.
"""
