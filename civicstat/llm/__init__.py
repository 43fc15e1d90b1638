"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` table:
counting tokens, removing repeated lines and spans, grouping near copies,
extracting page text, removing benchmark passages, judging quality, encoding
to files of token ids, and masking personal data.
"""
