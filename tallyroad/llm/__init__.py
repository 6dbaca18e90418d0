"""Operators that prepare text for training language models. See README.md in this directory for details.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Every operator follows
these conventions, unless its docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Reports have one row per input row, including duplicate rows and rows with a null id.
- Null ids sort last wherever the smallest id is used as a tie-breaker.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""
