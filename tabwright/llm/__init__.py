"""Operators that turn a web crawl into LLM training data. The rest of the library does not depend on them."""
