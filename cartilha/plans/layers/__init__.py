"""The Silver and Gold tables, and the refresh that rebuilds every layer."""
