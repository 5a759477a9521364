"""Training-data operators for text corpora: near duplicates, repeated
passages, benchmark leaks, toxicity, quality, personal data, page text, language
model scores, chat examples and byte-level tokens.

Every operator takes and returns DataFrames; the work is partitioned,
shuffled and aggregated by Spark.
"""
