"""Customer value, segmentation and retention analysis."""
