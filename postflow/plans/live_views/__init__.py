"""Plans that maintain materialized views from the log stream."""
