"""Jobs that turn a raw text corpus into training data: filtering, deduplication, scoring, packing, encoding."""
