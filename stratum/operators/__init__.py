"""DataFrame operators: grouped counts, response decoding, step-log analysis."""
