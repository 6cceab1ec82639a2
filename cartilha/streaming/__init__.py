"""Publish and consume update events, and maintain the tables derived from them."""
