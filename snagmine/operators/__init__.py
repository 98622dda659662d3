"""Storage-agnostic DataFrame transformations and models."""
