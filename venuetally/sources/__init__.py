"""Reading and writing tables, landing-area files and the append-only stores."""
