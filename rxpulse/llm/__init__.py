"""Preparing text for language-model training: language, quality, duplicates, secrets, mixing, packing, chat format."""
