"""Schema-independent DataFrame -> DataFrame data-quality operators."""
