"""Change data capture between extracts, and incrementally maintained tables."""
