"""Sources: the star tables and the raw CSV feed they are loaded from."""

from starlens.sources.star import Star, conform, read_catalog_star, read_feed, read_star, read_table

__all__ = ["Star", "conform", "read_catalog_star", "read_feed", "read_star", "read_table"]
