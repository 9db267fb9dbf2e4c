"""Operators that turn a raw text corpus into training data: deduplication,
decontamination, language and quality scores, source mixing, token files."""
