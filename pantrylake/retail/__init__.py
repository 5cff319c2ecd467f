"""Product linking and pricing for online store listings."""
