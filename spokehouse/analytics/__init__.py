"""Business reports over the store and publish layers."""
