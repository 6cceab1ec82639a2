"""The data quality audit that gates a refresh, and detailed reports on its findings."""
