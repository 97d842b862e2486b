"""End-to-end jobs over the league tables; each returns a DataFrame."""
