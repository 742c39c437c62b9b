"""Preparation of text corpora for language model training: language and quality
labels, duplicate, contamination, licence and secret scans, text extraction,
fingerprints, token files and packed sequences. Each module holds one operator
over a DataFrame of texts; ``jobs`` applies them to the tables of a folder."""
