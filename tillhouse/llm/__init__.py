"""Text preprocessing operators for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Unless otherwise documented:

- null text is treated as an empty string, and text is never truncated;
- ``doc_id`` may be null or duplicated, and each row is treated as a separate document;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty DataFrame with the normal output schema.
"""
