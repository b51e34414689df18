"""Reading the audited tables and writing the tables the jobs keep."""
