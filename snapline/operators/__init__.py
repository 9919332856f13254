"""DataFrame-to-DataFrame operators shared by the feed jobs."""
