"""Load configurations that map staging columns to hubs, satellites and links."""
