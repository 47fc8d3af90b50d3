"""Readers and writers: input tables, bronze CSV objects, silver and gold."""
