"""Models trained on the feed to monitor its volume and decide what to track."""
