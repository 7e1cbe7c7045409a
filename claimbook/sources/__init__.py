"""Input readers and storage for the jobs' output tables."""
