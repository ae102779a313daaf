"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Each operator is a module of DataFrame functions, and ``jobs`` applies them to a directory of tables.
The rest of the library doesn't depend on this package.
"""
