"""Named jobs that chain operators over a folder of raw tables."""
