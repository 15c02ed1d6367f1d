"""Plans that ingest the feed into the log."""
