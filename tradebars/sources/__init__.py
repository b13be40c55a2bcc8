"""Readers and writers for input tables, warehouse tables, exports, the message topic and databases."""
