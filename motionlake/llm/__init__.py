"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""
