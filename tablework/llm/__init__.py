"""Preparing training text: archives, quality rules, duplicates, licences, mixing, benchmark overlap,
chat formatting, language-model scores, graded quality and secrets.

Each module holds one operator with its own general interface; ``jobs`` applies them to whole tables.
"""
