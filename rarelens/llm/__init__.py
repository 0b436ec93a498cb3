"""Text corpus preprocessing for language-model training.

Each operator takes and returns DataFrames. Documents have a ``doc_id`` (long) and a ``text``
(string) column; any other columns are passed through. Unless documented otherwise, all operators
handle edge cases the same way:

* Null text is treated as empty, and text is never truncated.
* There is one output row per input row, even with duplicate or null rows or ids.
* An output column overwrites any input column of the same name.
* An empty input produces an empty result with the usual schema.

Nothing else in ``rarelens`` depends on this subpackage.
"""
