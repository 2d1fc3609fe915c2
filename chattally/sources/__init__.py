"""Readers for exports, topics, member lists, stop words and stored tables."""
