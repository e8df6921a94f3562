"""Structured Streaming versions of the game-log tables."""
