"""Jobs: read the tables, run the operators, write the lake, return results."""
