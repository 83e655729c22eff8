"""Writers for the tables the jobs publish."""
