"""Schema-agnostic DataFrame-to-DataFrame operators."""
