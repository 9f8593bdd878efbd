"""Jobs that turn a table of crawled documents into training data."""
