"""Text preprocessing for language model training: scoring, deduplication, decontamination and mixing.

Operators take `docs`, a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and long texts are processed without truncation.
- Rows with the same `doc_id` and `text` count as one document, and each row receives that document's result.
- Rows with a null `doc_id` are scored and scanned as usual, but are not compared with other documents.
- Other columns pass through, except that an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
