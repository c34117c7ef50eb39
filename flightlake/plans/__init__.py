"""End-to-end jobs and reports assembled from the operators."""
