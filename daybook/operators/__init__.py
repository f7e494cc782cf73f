"""Skew-resistant DataFrame operators, independent of the weather and advertising domains."""
