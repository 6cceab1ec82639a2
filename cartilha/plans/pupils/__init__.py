"""Jobs that process the pupil microdata, the largest table."""
