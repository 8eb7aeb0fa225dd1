"""Operators for preparing language-model training text: quality rules, near-duplicate
and repeated-text removal, benchmark decontamination, secret, licence, language and
toxicity scans, token counts and source mixing."""
