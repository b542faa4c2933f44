"""Jobs: each reads the input folder, composes operators and returns a DataFrame."""
