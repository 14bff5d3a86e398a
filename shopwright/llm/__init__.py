"""Preparing text for language-model training, as Spark jobs over documents.

Each module holds one operator with its own general interface;
``shopwright.llm.jobs`` holds ready-made jobs over a folder of tables.
Operators read the columns they need by name, pass every other column
through, and keep their working columns under names starting with ``__``.
"""
