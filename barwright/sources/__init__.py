"""Raw input sources, their cleaning rules, and storage for job output tables."""
