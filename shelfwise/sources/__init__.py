"""Reading and writing the retail tables and files."""
