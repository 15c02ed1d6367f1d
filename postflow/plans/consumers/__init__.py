"""Plans that consume the log and write to the stores."""
