"""DataFrame-to-DataFrame operators of the click-counting jobs."""
