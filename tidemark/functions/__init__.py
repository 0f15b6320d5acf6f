"""Column expressions: envelope decoding and typing of all-string columns."""

from tidemark.functions import envelope, text

__all__ = ["envelope", "text"]
