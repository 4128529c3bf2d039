"""Jobs that write the project's tables, and entry functions over a data folder."""
