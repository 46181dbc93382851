"""Scalable, skew-tolerant utilities shared by the sources and operators."""
