"""Jobs over named tables: each reads its inputs from a folder and returns a DataFrame."""
