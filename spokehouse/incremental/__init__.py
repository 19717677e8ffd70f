"""Incremental jobs that apply change feeds to existing tables instead of rebuilding them."""
