"""Operators for preparing training text: de-duplication, filtering, mixing, sharding and search."""
