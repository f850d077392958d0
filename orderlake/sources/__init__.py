"""Readers and writers for every layer: source extract, bronze snapshots,
silver and gold tables, the change log and the model store."""
