"""Text indexing with lexical, semantic and hybrid search."""
