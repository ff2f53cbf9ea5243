"""Tables updated incrementally from a file stream or a scheduled catch-up run."""
