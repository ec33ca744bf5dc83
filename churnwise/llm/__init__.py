"""Training-data operators over text tables: language, duplicates, quality, leaks, secrets, packing."""
