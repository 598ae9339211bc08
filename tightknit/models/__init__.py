"""Models fitted on triangle and clustering features."""
