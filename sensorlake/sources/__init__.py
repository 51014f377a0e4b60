"""Readers for the landed tables, the message log and configuration documents."""
