"""Operators for preparing language-model training data.

Quality scoring, near-duplicate grouping, benchmark decontamination, tokenising,
main-text extraction, licence detection, URL screening, chat formatting, language-model
scoring and exact vector search.  Each module takes and returns DataFrames; `jobs`
applies them to a folder of tables.
"""
