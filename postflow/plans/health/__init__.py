"""Plans that run health checks on the feed, the log and the stores."""
