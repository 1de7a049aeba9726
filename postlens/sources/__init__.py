"""Readers for the post feed, the line feed, the map reference tables and stored count datasets."""
