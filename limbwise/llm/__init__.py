"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. These rules apply to every operator;
see each operator's docstring for its specific behaviour:

* Null texts are treated as empty strings, and texts are never truncated.
* Ids may be null or duplicated; every input row is a separate document.
* An empty input produces an empty result with the usual schema.
* Other columns may have any name. An operator that returns its input columns overwrites any that
  share a name with its output columns, and passes the rest through unchanged.

Nothing else in the library depends on this package.
"""
