"""Storage layout and I/O for the manifest, the data lake, raw files and stored tables."""
