"""Models trained on the listening history and the track catalogue."""
