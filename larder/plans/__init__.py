"""Table builders (the star schema) and end-to-end jobs."""
