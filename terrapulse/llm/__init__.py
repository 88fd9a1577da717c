"""Operators that prepare text for training language models.

Each module is one operator over a table of documents (``doc_id``, ``text``, ...) or
vectors; ``jobs`` holds the runnable jobs, each a function of ``(spark, data_dir)``.
Nothing else in the package imports this one.

Words are runs of anything but ASCII white space (space, tab to carriage return).
"""
