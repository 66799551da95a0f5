"""Corpus preparation for language-model training.

Each module holds one operator and the job that applies it to a whole table:
quality rules, token counts, secret scans, benchmark decontamination, WARC
archives, byte-level BPE, repeated passages, licence scans, chat formatting
and SimHash near-duplicates. Jobs take ``(spark, data_dir)``; operators take
DataFrames or columns.
"""
