"""Risk, vulnerability, priority and peer models built on municipality-level features."""
