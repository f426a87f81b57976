"""Staging views, the star schema and the tables derived from them."""
