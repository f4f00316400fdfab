"""Skew-resistant distributed query patterns shared by the operators."""
