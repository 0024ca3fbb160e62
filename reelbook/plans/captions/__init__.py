"""Jobs that process caption tracks and their timed cues."""
