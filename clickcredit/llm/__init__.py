"""Operators that prepare text corpora: deduplicate, filter, redact, tokenise and pack."""
