"""End-to-end jobs that read input paths, publish to an output directory and return a report."""
