"""The full-load pipeline: raw, store, publish and analysis layers, and their entry points."""
