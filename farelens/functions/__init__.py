"""Reusable column expressions."""

from farelens.functions import text

__all__ = ["text"]
