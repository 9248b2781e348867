"""Text-corpus operators: filtering, near-duplicate search, tokenization, packing and archives."""
