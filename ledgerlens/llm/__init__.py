"""Preparation of language-model training data: search, mixing, near duplicates, extraction, tokens, scans."""
