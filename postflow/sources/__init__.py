"""Data sources and sinks: the feed, the message log and the keyed stores."""
