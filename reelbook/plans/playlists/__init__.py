"""Playlist cleanup, ranking and recommendation jobs."""
