"""Preparing text for language-model training, as jobs over tables of documents and conversations."""
