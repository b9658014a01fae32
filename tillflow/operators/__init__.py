"""DataFrame transformations shared by backfills and streaming jobs."""
