"""Column expressions shared by the operators."""

from dockflow.functions import bands, clock, jsonv, text

__all__ = ["bands", "clock", "jsonv", "text"]
