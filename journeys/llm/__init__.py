"""Preparing text corpora for training language models.

Each module is one operator over tables of documents, web pages or vectors;
``queries`` applies them to the tables of a folder. Nothing outside this
subpackage imports it.

Conventions shared by all operators:

* a NULL text counts as an empty one, and texts are always read whole;
* tables that go from stage to stage carry their rows in one struct, so extra
  columns never clash with the operator's own;
* intermediate tables that must not change are written with ``checkpoint()``
  to the folder in ``spark.checkpoint.dir``.
"""
