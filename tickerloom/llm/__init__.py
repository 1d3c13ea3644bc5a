"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. The rest of the
library does not depend on this subpackage. All operators follow these conventions:

* Null text is treated as an empty string. Text is never truncated.
* Operators that compare documents require unique ids. They drop rows with a null id and deduplicate
  by id, keeping the first row ordered by content. The two classifiers score every row.
* "Earlier" and "first" refer to ordering by ``doc_id``, then by position in the text.
* Empty input produces an empty result with the usual schema.
* Extra columns are never read. When they are passed through, an output column overwrites any input
  column of the same name.
"""
