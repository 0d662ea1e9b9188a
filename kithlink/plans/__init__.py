"""End-to-end batch jobs, from input data to stored output."""
