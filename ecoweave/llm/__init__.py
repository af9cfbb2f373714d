"""Operators that prepare text, urls and embeddings as language-model training data."""
