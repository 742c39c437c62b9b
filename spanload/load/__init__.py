"""Loading: full refreshes by append or stage-and-swap, single-chunk loads,
restarts of failed chunks, and verification rounds."""
