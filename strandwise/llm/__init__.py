"""Text preprocessing for language model training: deduplication, filtering, scoring, formatting and tokenization."""
