"""Plans that fit a model and apply it."""
