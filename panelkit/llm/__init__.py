"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless an operator documents otherwise:

* ``docs`` has an integer ``doc_id`` and a string ``text``. Other columns pass through, but an
  output column overwrites any input column with the same name.
* Null text is treated as an empty string, empty input produces empty output, and text is never
  truncated.
* Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Rows with the
  same id and text are treated as one document, and each row receives that document's result.
"""
