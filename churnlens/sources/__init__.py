"""Readers of the subscription export, the session log and the reference tables."""
