"""Operators for preparing language-model training data: deduplication,
token counts and packing, language identification, vector search, secret
scans and web archives.  Each module holds one operator and the job that
applies it to a table folder."""
