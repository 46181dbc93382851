"""Lightweight Spark ML models trained on features built with DataFrame transformations."""
