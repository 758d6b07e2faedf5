"""Readers that turn raw lines into typed rows and quarantine rows."""
