"""Clean raw feed rows and manually entered results, and store them by season."""
