"""Readers and writers for topics, lake tables, SQL databases and webhooks."""
