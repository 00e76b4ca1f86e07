"""Feed schemas, readers, writers and warehouse tables."""
