"""Column-level building blocks: payload codec, feed text, labels, city keys."""
