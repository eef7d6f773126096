"""Operations on text corpora for training data: cleaning, deduplication, scans, mixing, encoding.

Every module holds one operator with its own general interface and a thin
query function of ``(spark, tables_dir)`` that applies it to the whole
``documents`` table.  Row order never matters, repeated rows are separate
documents unless a docstring says otherwise, and a null text counts as empty.
"""
