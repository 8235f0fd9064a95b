"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack."""
