"""Text and embedding operators for preparing language-model training data."""
