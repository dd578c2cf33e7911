"""Operators that prepare text corpora for language-model training.

Each module holds one operator: sharding, license scans, source mixing,
benchmark decontamination, HTML text extraction, toxicity scores, language-model
scores, near-duplicate classes, personal-data spans, quality rules,
collocations, token files and spelling variants.
``queries`` applies them to the ``documents`` and ``pages`` tables.
"""
