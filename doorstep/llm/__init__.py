"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators handle edge cases the same way:

* null text is treated as empty, and text is never truncated;
* each input row produces one output row, so duplicate rows get identical results;
* a null ``doc_id`` is passed through;
* empty input produces an empty result with the usual schema;
* extra columns are never read, regardless of their names. Reports omit them, and operators that
  filter or rewrite the corpus pass them through.
"""
