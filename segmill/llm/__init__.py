"""Text corpus preparation for language model training: filter, deduplicate, score, tokenize and pack.

A documents table has a bigint ``doc_id`` and a string ``text``. Unless an operator states otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every input row gets its own result, including rows with a null id and duplicate rows;
- empty input produces an empty result with the usual schema;
- reports ignore extra columns, and filters pass them through unchanged regardless of their names.
"""
