"""DataFrame-to-DataFrame operators that serve batch and streaming jobs alike."""
