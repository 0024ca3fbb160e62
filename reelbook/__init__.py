"""Listings, transcripts and summary reports for video playlists and channels, on Spark."""

__version__ = "0.1.0"
